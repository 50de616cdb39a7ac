"""Whole jobs over a data folder, one function per job, each ``(spark, data_dir) -> DataFrame``."""
