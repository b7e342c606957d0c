"""Batch jobs that take DataFrames as input and maintain ``Lakehouse`` tables.

Jobs take ``run_time`` as a parameter instead of reading the clock. They are idempotent: rerunning
a completed or failed job with the same inputs and run time produces the same data as a single run.
"""
