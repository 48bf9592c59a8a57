"""Ready-made jobs over the raw tables under a root folder.

Every function takes ``(spark, root)``, reads the raw Parquet tables it
needs from ``root`` with their declared schemas and returns a lazy result
DataFrame. Parameters of the underlying operators are keyword arguments.
"""
