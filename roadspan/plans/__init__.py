"""Batch jobs.

Each module defines DataFrame transformations, followed by jobs that take ``(spark, data_dir)``
and apply them to the input tables. The ``sql`` folder contains plain SQL reference
implementations, which the tests compare the job results against.
"""
