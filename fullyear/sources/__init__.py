"""Ingestion of delivered files, and readers and writers for stored tables."""
