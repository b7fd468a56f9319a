"""End-to-end jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs never modify their input.

A `.sql` file next to a job holds the equivalent DuckDB query; see `cross_check`.
"""
