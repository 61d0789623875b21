"""wardqc: quality control of intensive-care tables on Spark.

Checks tables against declared contracts, profiles missing values, repeats
and distributions, compares category labels with expected vocabularies,
masks implausible measurements, finds overlapping stays and gathers the
results into per-table findings, all as DataFrame jobs.
"""

__version__ = "0.1.0"
