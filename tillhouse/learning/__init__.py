"""Models trained on sales data: segmentation, prediction, forecasting, price elasticity and anomaly detection."""
