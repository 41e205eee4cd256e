"""Sinks for job output: warehouse tables, with optional replication to Kafka, JDBC or the console."""
