"""Structured Streaming jobs.

The ``start_*`` functions take a message stream, a sink and a checkpoint directory, and return
the running query. Jobs with a ``(spark, data_dir)`` signature replay a recorded topic through them and
return the output.
"""
