"""Preparing text for training language models: cleaning, deduplication, packing.

Each module holds one operator on DataFrames and the job that applies it to a folder
of tables. Nothing outside this package imports it.
"""
