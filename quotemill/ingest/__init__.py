"""Ingestion of vendor responses into the archive and the raw tables, without type casting or cleaning."""
