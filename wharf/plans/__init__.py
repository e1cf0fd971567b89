"""Ready-made jobs of the sample sales warehouse.

Each job takes a Spark session and a snapshot directory (one Parquet dataset per
table) and returns a DataFrame; jobs that need storage take a fresh folder below
the shared work folder, so they can run in any order and more than once.
"""
