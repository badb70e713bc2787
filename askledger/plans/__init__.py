"""Batch jobs, grouped by domain.

Every job takes `(spark, data)`, where `data` locates its input tables, and returns a DataFrame.
Jobs that write output also take `output_dir`.
"""
