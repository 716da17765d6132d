"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by the jobs: functions of
`(spark, data_dir)` that read a data directory, run a transformation and write any outputs.
"""
