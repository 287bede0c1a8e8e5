"""searchlink: full-text search, facets, record linkage, blocked deduplication and spatial
linkage as Spark DataFrame jobs.

Indexes are ordinary DataFrames (postings, documents, term and collection statistics) that
can be saved as Parquet; every operator is composed from Spark's built-in functions so that
Catalyst plans whole jobs.
"""

__version__ = "0.1.0"
