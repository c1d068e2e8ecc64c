"""Batch jobs, organized into one package per domain.

A job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is anything that
:class:`kitline.sources.tables.Tables` accepts. Jobs that write results take an output location, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
