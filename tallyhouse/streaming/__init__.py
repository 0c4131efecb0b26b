"""Structured Streaming jobs that process files arriving in ``<source>/<table>.parquet``.

By default, a job processes all available files, stops, and returns its table. When restarted with the
same ``output``, it resumes where it stopped. See ``runner.TriggerConfig`` for running continuously.
"""
