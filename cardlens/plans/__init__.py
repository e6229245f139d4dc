"""Predefined queries and end-to-end jobs over the issuer's tables.

Each takes a SparkSession and a data directory and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new subdirectory of the shared directory. Each package's ``sql``
module reimplements its queries in DuckDB SQL as an independent reference.
"""
