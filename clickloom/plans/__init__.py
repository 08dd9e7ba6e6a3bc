"""Batch jobs that compose sources, operators and reports, and write to the event store and the warehouse."""
