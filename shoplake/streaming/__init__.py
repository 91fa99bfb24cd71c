"""Structured Streaming jobs over the event topic: bronze ingest, live monitor, layer refresh."""
