"""Models trained on flight history: classification, forecasting, clustering and anomaly detection."""
