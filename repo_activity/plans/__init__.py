"""End-to-end jobs: ingest, replay, merge, health and dashboard refresh."""
