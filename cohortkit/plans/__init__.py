"""Health plan analytics jobs, built from the operators.

Each job is a function ``job(spark, data_dir, **settings)`` that reads the source tables and returns its main
result. Jobs that also write lists, reports or models accept ``output``, the root path of a
:class:`~cohortkit.sources.workspace.Workspace`. The ``*_sql`` modules contain equivalent DuckDB reference
queries, which the tests use to verify job results.
"""
