"""Writing report results as CSV folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc.session import join_path, run_dir

# Quotes are doubled inside quoted values, and spaces and line breaks around labels survive.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: On reading, an empty field is NULL and a quoted empty one is empty text, as they were written; the token itself never occurs.
CSV_READ = {**CSV_TEXT, "header": True, "multiLine": True, "nullValue": "\x00"}

WRITTEN_SCHEMA = "folder string, rows bigint"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """The table as written to `path` in Parquet: what follows starts from the files and nothing is computed twice."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tables that only later steps of the same run need, in a new folder of their own.

    Only tables that this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.names = spark, run_dir(spark, label), set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        written = write_table(df, join_path(self.folder, name))
        self.names.add(name)
        return written

    def drop(self, *names: str) -> None:
        """Removes tables that nothing reads any more."""
        for name in self.names.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(join_path(self.folder, name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.names.remove(name)


def read_written_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV folder of this module, as text; NULL and empty text are told apart."""
    return spark.read.options(**CSV_READ).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """One CSV folder with a header, replacing an earlier run's folder at `path`.

    `single_file` coalesces to one task; use it only for bounded aggregates.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(header=True, **CSV_TEXT)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path


def write_report(results: dict[str, DataFrame], out_dir: str, table: str, small: set[str] = frozenset(),
                 parallelism: int = 4) -> dict[str, str]:
    """Writes each result as the folder `<table>_<result>` under `out_dir`.

    The writes are independent jobs, submitted from `parallelism` threads so
    that small result tables do not leave the cluster idle between jobs.
    """
    targets = {f"{table}_{name}": (df, join_path(out_dir, f"{table}_{name}"), name in small)
               for name, df in results.items()}
    if parallelism <= 1 or len(targets) <= 1:
        return {folder: write_csv(df, path, single) for folder, (df, path, single) in targets.items()}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {folder: pool.submit(write_csv, df, path, single) for folder, (df, path, single) in targets.items()}
        return {folder: f.result() for folder, f in futures.items()}


def written_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """Reads each written folder back and counts its data rows."""
    parts = []
    for folder, path in written.items():
        back = read_written_csv(spark, path)
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(folder).alias("folder"), "rows"))
    if not parts:
        return spark.createDataFrame([], WRITTEN_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
