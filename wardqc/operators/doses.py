"""Medication doses in different units as one comparable amount per minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardqc.functions.values import null_nan

# An amount, per kilogram or not, by the minute or hour.
DOSE_UNIT = r"^(mcg|mg|units)(/kg)?/(min|hr)$"


def standard_doses(df: DataFrame, dose: str, unit: str, weight: str) -> DataFrame:
    """Adds `standard_dose` and `standard_unit` ('mcg/min' or 'units/min').

    Case and white space in units don't matter.  Other units, such as volumes of
    unknown strength, have no standard unit and no standard dose; a dose per
    kilogram has none without a weight.  Implausible doses are converted too.
    """
    plain = F.lower(F.regexp_replace(unit, r"\s+", ""))

    def part(i: int) -> Column:
        return F.regexp_extract(plain, DOSE_UNIT, i)

    standard = F.when(part(1) == "units", "units/min").when(part(1) != "", "mcg/min")
    amount = null_nan(dose) * F.when(part(1) == "mg", 1000.0).otherwise(1.0)
    amount = amount * F.when(part(2) == "", 1.0).otherwise(F.col(weight))
    each_minute = amount / F.when(part(3) == "hr", 60.0).otherwise(1.0)
    return df.select("*", F.when(standard.isNotNull(), each_minute).alias("standard_dose"), standard.alias("standard_unit"))
