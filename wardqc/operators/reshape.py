"""Reshaping wide measurement tables into long (id..., attribute, value) form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardqc.functions.values import null_nan


def unpivot_measures(df: DataFrame, ids: list[str], measures: list[str]) -> DataFrame:
    """One row per input row and measure: ids, attribute (the column name) and value.

    Every measure is made a double first (flags as 1.0/0.0, NaN as NULL), so
    mixed numeric and boolean measures can share one value column.  Rows and
    NULL values are kept: the output has len(measures) rows per input row.
    """
    kinds = dict(df.dtypes)
    cols = []
    for m in measures:
        c = F.col(f"`{m}`")
        if kinds.get(m) == "boolean":
            c = c.cast("double")
        cols.append(null_nan(c.cast(T.DoubleType())).alias(m))
    return df.select(*ids, *cols).unpivot(ids, measures, "attribute", "value")
