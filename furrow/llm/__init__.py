"""Preparing text corpora for language-model training: filtering, deduplication, packing, search.

Every operator takes and returns DataFrames. Texts are used whole, and intermediate tables
go to the shared folder named by ``spark.checkpoint.dir``.
"""
