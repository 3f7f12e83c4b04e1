"""Readers and writers for tables, message logs, CSV files, Kafka and saved models."""
