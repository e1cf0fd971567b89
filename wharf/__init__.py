"""wharf: stage, restore, verify, query, export and maintain a Parquet warehouse on Spark.

Every operator is a plain function over DataFrames, paths and the Spark catalog.
Table rows never pass through the Python driver; only small reports (one row per
table or per file group) are built from metadata.
"""

__version__ = "0.1.0"

SALES_DATASETS = (
    "order_headers",
    "order_lines",
    "territories",
    "journal_entries",
    "snapshot_files",
)
"""Datasets of the sample sales warehouse that the lab jobs stage and restore."""
