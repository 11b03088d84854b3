"""Models trained on audit data: risk scoring, distance estimation, forecasting, clustering and outlier detection."""
