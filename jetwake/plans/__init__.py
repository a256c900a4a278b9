"""Predefined jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans only wire the input tables to library functions. Any output is written to scratch storage that lasts for the
lifetime of the application; for a persistent warehouse, use the ``warehouse`` package or the CLI.
"""
