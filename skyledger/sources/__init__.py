"""Readers for stored tables, landed files and Kafka topics."""
