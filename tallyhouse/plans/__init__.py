"""Batch jobs. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of tables, the output of an upstream job, or ``Books``. Jobs that write also take an
``output`` directory; if it is omitted, they perform a dry run in scratch space.
"""
