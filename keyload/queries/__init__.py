"""Predefined jobs for the particle workload. Each takes a SparkSession and the directory of the input tables.

A flow solver dumps particle trajectories as delimited text, to be loaded into the keyed table ``flow.particle``;
:mod:`keyload.queries.dataset` describes the tables. Inputs are never modified. Each job writes its output to a
new directory, named after the job, under the cluster's ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the matching job module, which the tests compare against.
"""
