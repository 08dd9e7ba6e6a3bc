"""Storage layer: Parquet tables with atomic commits, the event store and the star schema."""
