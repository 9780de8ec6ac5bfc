"""Credit-risk jobs that apply the generic operators to a lender's tables.

Each job takes a Spark session and the input data directory, and returns a DataFrame. Jobs that
write also take an ``output_dir``, which defaults to shared scratch space. Each ``<module>_sql``
holds a DuckDB SQL reference implementation of ``<module>``, used as an independent check.
"""
