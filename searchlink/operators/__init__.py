"""Operators over DataFrames: indexing, retrieval, top-k, linkage, spatial joins, graphs."""
