"""Data sources: Parquet tables, log directories, relational databases, Kafka topics, sockets and replays."""
