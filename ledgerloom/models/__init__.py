"""Models fitted on the ledger: categorization, segmentation, forecasting and anomaly detection."""
