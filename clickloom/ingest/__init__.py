"""Ingestion of raw log lines into validated, geolocated and deduplicated events."""
