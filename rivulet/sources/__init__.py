"""Inputs and outputs: parquet tables, text folders, Kafka topics and text sinks."""
