"""Jobs: each reads the input tables from a data folder and returns its result.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs whose result is a
stored table also write it (see :mod:`newslens.storage`) and return the written table.
"""
