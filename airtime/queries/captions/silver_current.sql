SELECT * FROM silver_segments
QUALIFY rank() OVER (PARTITION BY video_id ORDER BY dt DESC, dominio DESC) = 1
