"""Preconfigured runs of every job for the 2024 year-end close.

Each plan takes ``(spark, data_folder)`` and returns the job's result. The folder holds a ledger
dump and the landed feed. Plans treat it as read-only and write any output to a new folder under
``spark.checkpoint.dir``. To use other parameters or retain the output, call the job directly or use
the command line.
"""
