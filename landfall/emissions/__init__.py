"""Jobs that ingest, curate, report on and model yearly per-capita emissions."""
