"""Named queries that take a SparkSession and a directory of Parquet tables and return a DataFrame.

Each query reads the tables it needs and applies operators, jobs or models to them. Queries that
write output accept an ``out_dir`` and default to a temporary shared directory.
"""
