"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A module `x` has a companion `x_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
