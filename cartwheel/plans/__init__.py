"""Jobs: ingest, staging, marts, analyses, checks and reports.

Each job is a pure ``DataFrame -> DataFrame`` function plus, where it reads
inputs from a folder, a ``*_job(spark, source_dir, ...)`` wrapper.
"""
