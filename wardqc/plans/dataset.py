"""Running every table suite over a data set, restartably.

Each suite's findings are written as a small Parquet table under the run's
output folder as soon as the suite finishes, inside that suite's own error
guard: Spark evaluates lazily, so a failure surfaces while writing, and is
then recorded as an `error` row without stopping the other tables.  A
restarted run finds the finished tables' findings and does not redo them;
absent and failed tables are tried again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from wardqc import contracts as K
from wardqc.plans import suites
from wardqc.session import join_path
from wardqc.sources import sinks, tables


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _row(spark, table: str, check: str, status: str, summary: str) -> DataFrame:
    return spark.createDataFrame([(table, 1, check, status, None, summary, "")], suites.FINDINGS_SCHEMA)


def run_dataset(spark: SparkSession, paths: list[str], out_dir: str, percent: float | None = None,
                seed: int = 0, parallelism: int = 3) -> DataFrame:
    """Findings of every data table's suite; absent tables are `skipped`, failing ones `error`.

    Tables are named by file stem; an unknown suffix raises before any work.
    Every table's report folders are written under `out_dir`, and the
    findings of all tables are returned from the written findings tables.
    Suites are independent, so `parallelism` of them are submitted at once.
    The combined findings, with their summaries and advice, are also written
    as the CSV folder `dataset_findings`.
    """
    tables.check_suffixes(paths)
    given = {tables.table_name(p): p for p in paths if path_exists(spark, p)}

    def load(name: str) -> DataFrame | None:
        return tables.load_tables(spark, [given[name]])[name] if name in given else None

    def run_one(table: str) -> str:
        """Where the table's findings are; only finished tables keep theirs for the next run."""
        target = join_path(out_dir, "_findings", table)
        if path_exists(spark, join_path(target, "_SUCCESS")):
            return target
        unfinished = join_path(out_dir, "_unfinished", table)
        if table not in given:
            _row(spark, table, "table", "skipped", "table not provided").write.mode("overwrite").parquet(unfinished)
            return unfinished
        try:
            spec = suites.SUITES[table]
            rep = suites.run_suite(
                spark, table, load(table), rules=load(K.RULES_TABLE) if spec.rule_set else None,
                parent=load("hospitalization") if table == "adt" else None, percent=percent, seed=seed, out_dir=out_dir,
            )
            rep.findings.coalesce(1).write.mode("overwrite").parquet(target)
            return target
        except Exception as exc:  # one table's failure must not stop the others
            _row(spark, table, "suite", "error", f"{type(exc).__name__}: {exc}").write.mode("overwrite").parquet(unfinished)
            return unfinished

    names = sorted(K.DATA_TABLES)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        done_paths = list(pool.map(run_one, names))
    findings = spark.read.schema(suites.FINDINGS_SCHEMA).parquet(*done_paths)
    sinks.write_csv(findings.orderBy("table_name", "seq"), join_path(out_dir, "dataset_findings"), single_file=True)
    return findings.select(*suites.FINDING_COLUMNS)
