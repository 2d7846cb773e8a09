"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and a job that applies it to
a folder of Parquet tables.
"""
