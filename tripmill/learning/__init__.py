"""Machine learning models trained on clean trips: prices, durations, tips, demand and anomaly detection."""
