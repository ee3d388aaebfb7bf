"""Ingestion, curation, reporting and modelling jobs for wiki change events."""
