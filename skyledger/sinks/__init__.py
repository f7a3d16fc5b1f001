"""Folder, table and topic sinks that tolerate batch redelivery."""
