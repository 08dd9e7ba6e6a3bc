"""Structured Streaming jobs for the log topic and text sources. Every job resumes exactly from its checkpoint."""
