"""Compares a new delivery of the tables with the one it replaces."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from wardqc.operators.deliveries import change_counts, row_changes
from wardqc.session import join_path
from wardqc.sources.sinks import write_table

COUNTS_SCHEMA = ("table_name string, former_rows bigint, new_rows bigint, removed_rows bigint, added_rows bigint, "
                 "removed_ids bigint, added_ids bigint, changed_ids bigint")


def compare_deliveries(spark: SparkSession, former: dict[str, DataFrame], new: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """One row per table with what was lost, added and altered; the rows themselves go to `<out_dir>/<table>.parquet`.

    Tables are compared by patient where they describe patients, else by stay.
    A table that only one delivery has counts as empty in the other.
    """
    def compare(name: str) -> tuple:
        before, after = former.get(name), new.get(name)
        before = after.limit(0) if before is None else before
        after = before.limit(0) if after is None else after
        key = "hospitalization_id" if "hospitalization_id" in {*before.columns, *after.columns} else "patient_id"
        changes = write_table(row_changes(before, after), join_path(out_dir, f"{name}.parquet"))
        return (name, *change_counts(before, after, changes, key).first())

    # One row of counts per table; a single plan for all tables would hold all their broadcasts at once.
    with ThreadPoolExecutor(max_workers=2) as pool:
        return spark.createDataFrame(list(pool.map(compare, dict.fromkeys([*former, *new]))), COUNTS_SCHEMA)
