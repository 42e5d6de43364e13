"""Ready-to-run batch queries and jobs.

Each takes a SparkSession and a `source`: a directory of Parquet tables or the output directory of
an earlier job. Read-only queries also accept an `ElectionData`. Jobs that write also take a
`target` directory, which defaults to a new one under the cluster's shared directory.
"""
