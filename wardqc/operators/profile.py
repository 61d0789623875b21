"""Table profiling: row and id counts, duplicates, missingness, label mappings.

Each profile is one scan feeding one aggregation.  Per-column checks are
fused into a single `agg` (one pass for all columns) and transposed into a
long result afterwards, so the number of columns never multiplies the scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardqc.functions.values import is_missing

PATIENT_ID = "patient_id"
HOSPITALIZATION_ID = "hospitalization_id"


def q(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def sample_percent(df: DataFrame, percent: float | None, seed: int = 0, keys: list[str] | None = None) -> DataFrame:
    """Seeded sample without replacement of about percent/100 of the rows.

    Without `keys`, a Bernoulli sample: every row, each copy of a repeated row
    included, is kept independently; the same input files, percent and seed
    give the same rows.  With `keys`, whole key groups (say, every row of a
    sampled patient) are kept or dropped by a hash of the key and the seed, so
    the choice is the same whatever the partitioning and across tables.
    None or 100 returns the input.
    """
    if percent is None or percent >= 100:
        return df
    if percent <= 0:
        return df.limit(0)
    if keys:
        digest = F.md5(F.concat_ws("\x1f", F.lit(str(seed)), *[q(k).cast("string") for k in keys]))
        unit = F.conv(F.substring(digest, 1, 12), 16, 10).cast("double") / float(16 ** 12)
        return df.where(unit < F.lit(percent / 100.0))
    return df.sample(withReplacement=False, fraction=percent / 100.0, seed=seed)


def table_overview(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row: rows, distinct non-null patient_id and hospitalization_id (NULL if absent).

    Exact counts aggregate the distinct ids (partial aggregation on each
    partition keeps a hot id to one row per partition); `approx=True` uses
    HyperLogLog sketches of 2^13 registers, with a standard error of about 1%.
    """
    def distinct(c: str) -> Column:
        if c not in df.columns:
            return F.lit(None).cast("bigint")
        return F.hll_sketch_estimate(F.hll_sketch_agg(q(c).cast("string"), 13)) if approx else F.count_distinct(q(c))

    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct(PATIENT_ID).cast("bigint").alias("distinct_patients"),
        distinct(HOSPITALIZATION_ID).cast("bigint").alias("distinct_hospitalizations"),
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows and duplicate_rows = rows minus distinct whole rows.

    Grouping compares every column with NULL equal to NULL and NaN equal to
    NaN.  The grouping is partially aggregated on each partition before the
    shuffle, so exact repeats collapse early.
    """
    groups = df.groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def missingness(df: DataFrame, total_rows=None) -> DataFrame:
    """Per column: missing_count (NULL, or NaN in floating columns) and percent of rows.

    Every column is reported, including those with nothing missing, in one
    aggregation pass.  The percent is NULL for an empty table.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_missing(q(f.name), f.dataType)).alias(f"__m{i}"))
    row = df.agg(*aggs)
    total = F.lit(total_rows).cast("bigint") if total_rows is not None else F.col("__rows")
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing_count"))
        for i, f in enumerate(df.schema.fields)
    ])
    return row.select(total.alias("__total"), F.inline(cells)).select(
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.try_divide(F.col("missing_count") * F.lit(100.0), F.col("__total")).alias("missing_pct"),
    )


def name_category_pairs(columns: list[str]) -> list[tuple[str, str]]:
    """Pairs (x_name, x_category): the sibling replaces every '_name' with '_category'."""
    present = set(columns)
    pairs = []
    for c in columns:
        if "_name" in c:
            sibling = c.replace("_name", "_category")
            if sibling in present and sibling != c:
                pairs.append((c, sibling))
    return pairs


MAPPING_SCHEMA = "name_column string, category_column string, name string, category string, counts bigint"


def name_category_mapping(df: DataFrame) -> DataFrame:
    """Counts of each (name, category) value pair for every name/category column pair.

    All pairs are counted in one pass: each row contributes one cell per pair
    (rows NULL on either side are dropped before the shuffle) and a single
    grouped count follows.
    """
    pairs = name_category_pairs(df.columns)
    if not pairs:
        return df.sparkSession.createDataFrame([], MAPPING_SCHEMA)
    cells = F.array(*[
        F.struct(
            F.lit(n).alias("name_column"),
            F.lit(c).alias("category_column"),
            q(n).cast("string").alias("name"),
            q(c).cast("string").alias("category"),
        )
        for n, c in pairs
    ])
    live = F.filter(cells, lambda x: x["name"].isNotNull() & x["category"].isNotNull())
    return (
        df.select(F.inline(live))
        .groupBy("name_column", "category_column", "name", "category")
        .agg(F.count(F.lit(1)).alias("counts"))
    )


def mapping_union(mapping: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Stacks mapping counts so each pair fills its own two columns, NULL elsewhere."""
    cols = []
    for n, c in pairs:
        mine = (F.col("name_column") == n) & (F.col("category_column") == c)
        cols += [F.when(mine, F.col("name")).alias(n), F.when(mine, F.col("category")).alias(c)]
    wanted = F.lit(False)
    for n, c in pairs:
        wanted = wanted | ((F.col("name_column") == n) & (F.col("category_column") == c))
    return mapping.where(wanted).select(*cols, "counts")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of a column."""
    return df.where(q(column).isNotNull()).groupBy(q(column).alias(column)).agg(F.count(F.lit(1)).alias("count"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """n rows in a total order over all columns, so the same input gives the same rows.

    Planned as a top-k (each partition keeps n rows), never a full sort.
    """
    order = [q(c).asc_nulls_last() for c in df.columns]
    return df.orderBy(*order).limit(n)


def describe_all(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row per column: count; unique/top/freq for text and flags; spread for timestamps.

    Two passes over disjoint columns, each reduced to distinct (column, value)
    counts by partial aggregation before any shuffle: text-like columns give
    count, unique, top (most frequent, ties to the smallest value) and freq;
    timestamp columns give count, extremes, the exact mean (microseconds summed
    as decimals) and quartiles by distributed selection, truncated to the
    microsecond.  Columns of other types report their count only.  Empty or
    all-null columns have count 0 and NULL elsewhere.
    """
    from wardqc.functions.values import to_timestamp_utc
    from wardqc.operators import stats

    fields = df.schema.fields
    spark = df.sparkSession
    times = [f for f in fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]
    others = [f for f in fields if f not in times]
    texty = {f.name for f in others if isinstance(f.dataType, (T.StringType, T.BooleanType))}
    order = spark.createDataFrame([(i, f.name) for i, f in enumerate(fields)], "__pos int, column_name string")
    ts_fields = ["ts_mean", "ts_min", "ts_q1", "ts_median", "ts_q3", "ts_max"]

    parts = []
    if others:
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), q(f.name).cast("string").alias("value"))
                          for f in others])
        vc = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
        live = F.col("value").isNotNull()
        text = vc.groupBy("column_name").agg(
            F.sum(F.when(live, F.col("__n")).otherwise(F.lit(0))).alias("count"),
            F.count(F.when(live, F.lit(1))).alias("unique"),
            F.min(F.when(live, F.struct((-F.col("__n")).alias("neg"), F.col("value").alias("value")))).alias("__b"),
        )
        is_text = F.col("column_name").isin(list(texty)) if texty else F.lit(False)
        parts.append(text.select(
            "column_name", "count",
            F.when(is_text & (F.col("count") > 0), F.col("unique")).alias("unique"),
            F.when(is_text, F.col("__b.value")).alias("top"),
            F.when(is_text, -F.col("__b.neg")).alias("freq"),
            *[F.lit(None).cast("timestamp").alias(t) for t in ts_fields],
        ))
    if times:
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                   F.unix_micros(to_timestamp_utc(q(f.name), f.dataType)).alias("__x"))
                          for f in times])
        long = df.select(F.inline(cells))
        counts = stats.value_counts(long, ["column_name"], F.col("__x"))
        v, c = F.col("__v"), F.col("__c")
        spread = counts.groupBy("column_name").agg(
            F.sum(F.when(v.isNotNull(), c).otherwise(F.lit(0))).alias("count"),
            F.min("__v").alias("__min"),
            F.max("__v").alias("__max"),
            F.try_divide(F.sum(v.cast("decimal(38,0)") * c), F.sum(F.when(v.isNotNull(), c))).alias("__mean"),
        )
        if approx:
            qs = long.groupBy("column_name").agg(stats.quartiles(F.col("__x").cast("double"), True).alias("__qa"))
            qs = qs.select("column_name", *[F.col("__qa")[i].alias(f"__q{i}") for i in range(3)])
        else:
            qs = stats.quantiles_from_counts(counts, ["column_name"])

        def ts(x):
            return F.timestamp_micros(F.floor(x).cast("bigint"))

        parts.append(spread.join(qs, "column_name", "left").select(
            "column_name", "count",
            F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("freq"),
            ts(F.col("__mean")).alias("ts_mean"), F.timestamp_micros(F.col("__min")).alias("ts_min"),
            ts(F.col("__q0")).alias("ts_q1"), ts(F.col("__q1")).alias("ts_median"), ts(F.col("__q2")).alias("ts_q3"),
            F.timestamp_micros(F.col("__max")).alias("ts_max"),
        ))
    described = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return order.join(described, "column_name", "left").orderBy("__pos").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("unique").cast("bigint").alias("unique"), "top", F.col("freq").cast("bigint").alias("freq"),
        *ts_fields,
    )
