"""End-to-end jobs, one module per subject area.

Each job comes in two layers: a function over DataFrames that does the work,
and a function of ``(spark, data_dir)`` that reads the platform's tables from
``data_dir`` and calls it.
"""
