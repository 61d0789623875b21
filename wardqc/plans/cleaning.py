"""The cleaned data set: repeats removed, types converted, implausible values nulled, every table written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardqc import contracts as K
from wardqc.functions.values import FLOATING, is_missing, null_nan
from wardqc.operators import ranges, schema, text
from wardqc.operators.profile import q
from wardqc.plans.dataset import path_exists
from wardqc.plans.suites import SUITES
from wardqc.session import join_path

COUNTS = ("rows_read", "repeats_removed", "rows_written", "values_unconverted", "outliers_nulled")
COUNTS_SCHEMA = "table_name string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def _count(conditions: list[Column]) -> Column:
    """How many of the conditions hold."""
    return reduce(lambda a, b: a + b, (c.cast("int") for c in conditions), F.lit(0))


def clean_table(table: str, df: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """The cleaned rows of a table, with counts of what was done to each.

    Besides the table's columns the result has `__copies` (rows as read that
    this one stands for), `__unconverted` (cells that held a value and lost it
    by conversion) and `__outliers` (cells outside their range, now NULL).
    Rows repeat each other if all columns are equal as read, NULL equal to NULL
    and NaN to NaN.  Repeats collapse before the shuffle, and all else is one projection.
    """
    contract, spec = K.CONTRACTS[table], SUITES[table]
    if table == "labs":
        df = text.extract_numeric(df, "lab_value", spec.value)
    distinct = df.groupBy(*map(q, df.columns)).agg(F.count("*").alias("__copies"))
    # The declared types are set beside the values as read, so that both can be compared.
    before = distinct.withColumns({f"__read{i}": is_missing(q(f.name), f.dataType) for i, f in enumerate(df.schema.fields)})
    typed = schema.conform_types(before, contract)
    typed = typed.withColumns({f.name: null_nan(q(f.name)) for f in df.schema.fields if isinstance(typed.schema[f.name].dataType, FLOATING)})
    lost = [~q(f"__read{i}") & q(c).isNull() for i, c in enumerate(df.columns) if c in contract.types]
    typed = typed.withColumn("__unconverted", _count(lost)).drop(*(f"__read{i}" for i in range(len(df.columns))))

    if rules is None or not spec.rule_set:
        return typed.withColumn("__outliers", F.lit(0))
    limits = ranges.rule_limits(rules, spec.rule_set)
    masked = [spec.value] if spec.value else list(ranges.wide_limits(limits, df.columns))
    held = typed.withColumns({f"__held{i}": q(c).isNotNull() for i, c in enumerate(masked)})
    clean = ranges.mask_outliers_long(held, limits, spec.category, spec.value) if spec.value else ranges.mask_outliers_wide(held, limits)
    nulled = _count([q(f"__held{i}") & q(c).isNull() for i, c in enumerate(masked)])
    return clean.withColumn("__outliers", nulled).drop(*(f"__held{i}" for i in range(len(masked))))


def write_clean_table(spark: SparkSession, table: str, df: DataFrame, rules: DataFrame | None, path: str) -> DataFrame:
    """Write a cleaned table as Parquet and return its counts, which are taken while it is written."""
    seen = Observation()

    def total(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("bigint")

    observed = clean_table(table, df, rules).observe(
        seen, total(F.col("__copies")).alias("rows_read"), total(F.col("__copies") - 1).alias("repeats_removed"),
        F.count(F.lit(1)).alias("rows_written"), total(F.col("__unconverted")).alias("values_unconverted"),
        total(F.col("__outliers")).alias("outliers_nulled"),
    )
    clean = observed.drop("__copies", "__unconverted", "__outliers").write
    if path_exists(spark, join_path(path, "_SUCCESS")):  # only the counts of an interrupted run are missing
        clean.format("noop").mode("overwrite").save()
    else:
        clean.mode("append").parquet(path)
    counts = seen.get
    return spark.createDataFrame([(table, *(int(counts[c]) for c in COUNTS))], COUNTS_SCHEMA)


def clean_dataset(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, parallelism: int = 3) -> DataFrame:
    """Write every given table cleaned, as `<table>.parquet` under `out_dir`, and return one row of counts for each.

    The output is a data set of the same form; cleaning it again converts and
    masks nothing more.  The inputs stay as they are.  A run that is started again with the
    same `out_dir` keeps the tables that are finished.
    """
    rules = tables.get(K.RULES_TABLE)

    def clean(table: str) -> str:
        done = join_path(out_dir, "_counts", table)
        if not path_exists(spark, join_path(done, "_SUCCESS")):
            counts = write_clean_table(spark, table, tables[table], rules, join_path(out_dir, f"{table}.parquet"))
            counts.coalesce(1).write.mode("append").parquet(done)
        return done

    names = [t for t in K.CONTRACTS if t in tables]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done = list(pool.map(clean, names))
    return spark.read.schema(COUNTS_SCHEMA).parquet(*done) if done else spark.createDataFrame([], COUNTS_SCHEMA)
