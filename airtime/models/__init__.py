"""Models trained on the data lake: video scoring, channel clustering, forecasting, topics and term suggestions."""
