"""Models for sale period prediction, cost imputation, investor clustering and anomaly detection."""
