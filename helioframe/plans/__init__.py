"""Predefined jobs. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take `out_dir`; rerunning with the same `out_dir` overwrites the job's previous output.
If it is omitted, they write to a new directory under `spark.checkpoint.dir`. Each module has a companion
`<module>_sql` with equivalent DuckDB queries, which the tests use as reference implementations.
"""
