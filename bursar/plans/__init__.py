"""Batch jobs. Each job reads its tables from a data directory, applies operators and returns a DataFrame.

Every job takes `(spark, data_dir)` plus keyword options. Jobs that persist tables also take
`warehouse`, the output directory, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs never write to the data directory.

`sql/<job>.sql` defines a job's expected result in plain DuckDB SQL, and the tests check that the two match.
"""
