"""Readers: Parquet tables, text files, streams, Kafka and JDBC."""
