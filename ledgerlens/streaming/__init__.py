"""Structured Streaming versions of the loading and monitoring jobs.

Sources are Parquet files arriving in a folder (or one file, read as a
stream). Every job keeps its state in Spark's checkpointed state store or
in tables written per micro-batch, and every sink write is idempotent per
micro-batch (epoch), so a restarted query neither loses nor repeats rows.
The ``(spark, folder)`` entry points run the stream over everything
available and return the final result.
"""
