"""Catalog operators: ingest transforms, validation, loading, graph, search."""
