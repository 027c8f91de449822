"""farelake: batch ingestion, conforming, loading and enrichment of taxi trip data on Spark.

The library is a set of functions from DataFrame to DataFrame plus table writers:

* ``sources``    read deliveries: CSV files or CSV lines, Parquet, JSON replies, remote files
* ``functions``  column-level conforming: timestamps, fills, casts, JSON flattening
* ``operators``  row-level steps: windows, lookups, unions, row indexes, counts
* ``sinks``      the raw and processed lake layers, catalog tables, views and JDBC exports
* ``plans``      the pipelines and reports built from the pieces above
* ``streaming``  incremental ingestion of files and replies as they land
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
