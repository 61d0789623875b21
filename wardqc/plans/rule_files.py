"""Range and vocabulary checks from one rule file for each table, without a combined rule table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc import contracts as K
from wardqc.functions.values import null_nan
from wardqc.operators import ranges, schema, text, vocabulary
from wardqc.plans.suites import SUITES
from wardqc.sources.text_tables import read_rules_csv


def read_rule_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """The rules of all files as (rule_set, category, lower_limit, upper_limit); `files` names one for each table."""
    parts = [read_rules_csv(spark, path).select(F.lit(table).alias("rule_set"), "*") for table, path in files.items()]
    return reduce(DataFrame.unionAll, parts)


def _long_counts(df: DataFrame, category: str, value: str) -> DataFrame:
    """(category, v, n): how often each value occurs in each category."""
    return df.select(F.col(category).alias("category"), null_nan(F.col(value)).alias("v")).groupBy("category", "v").agg(F.count("*").alias("n"))


def _wide_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    cells = F.array(*(F.struct(F.lit(c).alias("category"), null_nan(F.col(c).cast("double")).alias("v")) for c in columns))
    return df.select(F.inline(cells)).groupBy("category", "v").agg(F.count("*").alias("n"))


def rule_file_report(spark: SparkSession, tables: dict[str, DataFrame], files: dict[str, str]) -> DataFrame:
    """Per table and rule: the effective limits, whether the category occurs, and what the rule catches.

    Returns (table_name, category, lower_limit, upper_limit, status,
    values_checked, outliers).  Rules that match nothing stay, with counts of 0.
    For a table with one column for each measure, a rule is `present` if there is a column of
    that name.  Each table is reduced to value counts once; only those meet the rules.
    """
    rules = ranges.normalize_rules(read_rule_files(spark, files))
    parts = []
    for table in files:
        spec, own = SUITES[table], rules.where(F.col("rule_set") == table).drop("rule_set", "rules")
        df = schema.conform_types(tables[table], K.CONTRACTS[table])
        if spec.category:
            if table == "labs":
                df = text.extract_numeric(df, "lab_value", spec.value)
            counts = _long_counts(df, spec.category, spec.value)
            keys = [r.category for r in own.select("category").collect()]
            status = vocabulary.category_coverage(spark, counts, "category", keys).select("category", "status")
        else:
            counts = _wide_counts(df, [c for c in K.RESPIRATORY_MEASURES if c in df.columns])
            status = own.select("category", F.when(F.col("category").isin(df.columns), "present").otherwise("missing").alias("status"))
        held = F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)
        caught = F.when(ranges.is_outlier("v", "lower_limit", "upper_limit"), F.col("n")).otherwise(0)
        found = counts.join(own, "category").groupBy("category").agg(F.sum(held).alias("values_checked"), F.sum(caught).alias("outliers"))
        parts.append(own.join(status, "category", "left").join(found, "category", "left").select(
            F.lit(table).alias("table_name"), "category", "lower_limit", "upper_limit", "status",
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("values_checked", "outliers")),
        ))
    return reduce(DataFrame.unionAll, parts)
