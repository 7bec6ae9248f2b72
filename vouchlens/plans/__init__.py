"""Batch jobs, organized into one package per domain.

A job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory of
Parquet tables or a :class:`~vouchlens.sources.tables.Tables`. Jobs that also write data take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
"""
