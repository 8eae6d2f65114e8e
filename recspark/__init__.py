"""recspark: rating analytics and recommendations as Spark DataFrame jobs.

The package turns an item catalog, user ratings and free-text tags into an
enriched catalog, popularity and mean-rating statistics, per-genre rankings,
matrix-factorization recommendations and item-to-item similarity lists.

Layout:
    functions  column expressions (parsing, calendar months, vector math)
    sources    text-delivery parsers, checked table scans and table writers
    operators  DataFrame-to-DataFrame building blocks
    plans      table-level jobs that read a folder of tables and write results
    streaming  Structured Streaming versions of the rating statistics
"""

__version__ = "0.1.0"
