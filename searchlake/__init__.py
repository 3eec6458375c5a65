"""searchlake: search-behaviour analytics on Spark.

Cleans a video platform's raw search log, corrects misspelt keywords against a
title catalog with a distributed character TF-IDF similarity join, maintains a
star schema (dimensions with surrogate keys, a user-plan history bridge and a
fact table), and derives marts, reports and data-quality checks from it.

Every operator is a function over DataFrames or Columns; only ``sources``
touches storage.
"""

__version__ = "0.1.0"
