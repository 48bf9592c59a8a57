"""furrow: distributed analytics for a farm-supply distributor on Apache Spark.

Every job is a function from DataFrames to a DataFrame; nothing is computed
until a Spark action runs. ``furrow.plans`` holds ready-made jobs that read the
raw Parquet tables under a folder, ``furrow.operators`` the reusable building
blocks, ``furrow.functions`` Column expressions, ``furrow.sources`` typed
readers and writers, and ``furrow.streaming`` the incremental jobs.
"""

__version__ = "0.1.0"
