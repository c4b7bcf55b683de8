"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; the underlying jobs
take an output path. Each subpackage also contains the equivalent DuckDB SQL for its queries.
"""
