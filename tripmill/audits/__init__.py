"""Audits of loads, quarantined records and anomalies that the data quality rules do not catch."""
