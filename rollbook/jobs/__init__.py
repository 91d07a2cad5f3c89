"""Batch jobs.

Every job has the signature ``job(spark, sources, target=None, settings=DEFAULTS)`` and returns a
DataFrame. ``sources`` specifies the input locations. ``target`` is the output table directory and
defaults to a new directory under ``spark.checkpoint.dir``. Inputs are never modified.

Each module has a companion ``*_sql`` module with reference queries in plain DuckDB SQL, written
for simplicity rather than scalability. The tests validate job output against those queries.
"""
