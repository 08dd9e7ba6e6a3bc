"""Data and site monitoring: data quality, crawlers, load, anomalies, lag and reconciliation."""
