"""End-to-end job runs over a directory of captured tables.

Each plan takes ``(spark, data_dir)``, runs a job on all of its input, stores checkpoints and outputs in shared scratch
space, and returns the result as a DataFrame. Use them to inspect a job's output on historical data.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the plan holds the DuckDB reference query that the
tests compare the plan against.
"""
