"""The refresh pipeline: ingest sources into bronze (raw), clean them into silver, and build the gold marts."""
