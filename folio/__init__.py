"""folio: a Spark-native book-catalog engine.

It reads landed crawler responses, flattens and enriches them, validates them,
merges them into a normalized catalog, answers catalog queries, projects the
catalog into a property graph and serves ranked title search, all as
DataFrame plans that Spark partitions and shuffles.
"""

__version__ = "0.1.0"
