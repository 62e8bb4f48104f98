"""Entry points that run each job and report on a Parquet directory: ``query(spark, data_dir)``.

The input directory is never modified. Queries that write use a new scratch lake on shared storage
and return the data written there, so they act as a dry run of the job.
"""
