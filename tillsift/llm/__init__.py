"""Prepare text for training language models: filter, deduplicate, search, mix, format and pack.

Each operator takes DataFrames. The ``(spark, data_dir)`` entry point at the end of its module runs
it on a data directory with production settings. Nothing else in the library imports this package.
"""
