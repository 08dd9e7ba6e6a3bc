"""Web clickstream analytics on Apache Spark: from raw access logs to reports, streaming aggregates and models."""

__version__ = "0.1.0"
