"""Whole jobs: dump ingestion and the link-graph build with resumable stages."""
