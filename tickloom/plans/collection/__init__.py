"""Ingestion: from vendor responses to keyed records on the topics."""
