"""Streaming ingestion of stored responses."""
