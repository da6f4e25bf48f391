"""Named queries of the form ``query(spark, data_dir)`` over a directory of input tables.

Queries that write data use a new lake in the shared scratch directory, so their input is never
modified. The ``*_sql`` modules hold the equivalent DuckDB SQL, which the tests use as a reference.
"""
