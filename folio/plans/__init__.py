"""Catalog queries: filters, joins, aggregates, set operations and views."""
