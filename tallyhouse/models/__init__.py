"""Revenue and demand forecasting, forecast evaluation, and anomaly detection."""
