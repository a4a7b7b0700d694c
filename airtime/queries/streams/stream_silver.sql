SELECT * FROM silver_build
