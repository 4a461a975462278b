"""End-to-end queries. Each takes a SparkSession and a raw data directory and returns a DataFrame.

Queries whose jobs persist output use a scratch workspace in the cluster's shared directory. To
retain that output, call the jobs with your own workspace or use the CLI.
"""
