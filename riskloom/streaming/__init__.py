"""Incremental ingest: landed files as file-source streams applied batch by batch to stored tables."""
