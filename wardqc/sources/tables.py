"""Loading a data set of table files, choosing the reader by suffix."""

from __future__ import annotations

import os
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wardqc.contracts import CONTRACTS
from wardqc.session import join_path
from wardqc.sources.text_tables import read_csv, read_fixed_width

READERS = (".csv", ".parquet", ".fst")


class UnsupportedFileType(ValueError):
    """A file whose suffix names no known reader."""


def table_name(path: str) -> str:
    """A table's name: the file name up to its first dot."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.split(".", 1)[0]


NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def nanosecond_columns(spark: SparkSession, path: str) -> list[str]:
    """Top-level columns stored as nanosecond timestamps, from the footer of the first file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    target = root
    if fs.getFileStatus(root).isDirectory():
        files = sorted((st.getPath() for st in fs.listStatus(root) if st.getPath().getName().endswith(".parquet")),
                       key=lambda x: str(x))
        if not files:
            return []
        target = files[0]
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(target, conf))
    try:
        fields = reader.getFooter().getFileMetaData().getSchema().getFields()
        return [str(f.getName()) for f in fields
                if f.isPrimitive() and "TIMESTAMP(NANOS" in str(f.getLogicalTypeAnnotation())]
    finally:
        reader.close()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files that Spark reads for a path."""
    jvm = spark.sparkContext._jvm
    found = spark.read.schema("unread int").parquet(path).inputFiles()
    return sorted(str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString()) for f in found)


def have_same_types(spark: SparkSession, path: str) -> bool:
    """Whether the columns of all files have the same types, nanoseconds apart from other times: one job over all footers."""
    probe = spark.newSession()
    probe.conf.set(NANOS_AS_LONG, "true")
    try:
        probe.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError):
        return False
    return True


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its stored types; nanosecond timestamps become microsecond UTC timestamps.

    Spark rejects nanosecond timestamps unless it reads them as whole
    nanoseconds; when a file has such columns, that session setting is
    switched on and the columns are converted, truncating to the microsecond.
    Files of one table that differ in their units are converted by group.
    """
    files = data_files(spark, path)
    if len(files) < 2 or have_same_types(spark, path):
        return in_microseconds(spark, spark.read, [path], nanosecond_columns(spark, path))
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        groups.setdefault(tuple(nanosecond_columns(spark, f)), []).append(f)
    if len(groups) == 1:
        return in_microseconds(spark, spark.read, [path], list(*groups))
    parts = [in_microseconds(spark, spark.read.option("basePath", path), group, list(nanos)) for nanos, group in groups.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def in_microseconds(spark: SparkSession, reader: DataFrameReader, paths: list[str], nanos: list[str]) -> DataFrame:
    """The Parquet files with their nanosecond columns `nanos` converted."""
    if not nanos:
        return reader.parquet(*paths)
    spark.conf.set(NANOS_AS_LONG, "true")
    df = reader.parquet(*paths)
    return df.withColumns({c: F.timestamp_micros(F.floor(F.col(c) / F.lit(1000)).cast("bigint")) for c in nanos})


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """One table file: .csv, .parquet or .fst (fixed-width text)."""
    lower = path.lower().rstrip("/")
    contract = CONTRACTS.get(table_name(path))
    if lower.endswith(".parquet"):
        return read_parquet(spark, path)
    if lower.endswith(".csv"):
        return read_csv(spark, path, contract)
    if lower.endswith(".fst"):
        return read_fixed_width(spark, path, contract=contract)
    raise UnsupportedFileType(f"unsupported file type for {path}: expected one of {', '.join(READERS)}")


def check_suffixes(paths: list[str]) -> None:
    """Raise for the first file whose suffix no reader knows."""
    for p in paths:
        if not p.lower().rstrip("/").endswith(READERS):
            raise UnsupportedFileType(f"unsupported file type for {p}: expected one of {', '.join(READERS)}")


def load_tables(spark: SparkSession, paths: list[str]) -> dict[str, DataFrame]:
    """Tables by name; a later file with the same name replaces an earlier one.

    Every suffix is checked before anything is read.
    """
    check_suffixes(paths)
    tables: dict[str, DataFrame] = {}
    for p in paths:
        tables[table_name(p)] = read_table(spark, p)
    return tables


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: table_name, rows and n_columns (as read)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_paths(folder: str, names: list[str], suffix: str = ".parquet") -> list[str]:
    return [os.path.join(folder, f"{n}{suffix}") if "://" not in folder else f"{folder.rstrip('/')}/{n}{suffix}"
            for n in names]


def list_table_files(spark: SparkSession, folder: str) -> list[str]:
    """Table files (known suffixes) directly inside a folder, on any Hadoop-supported storage."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(root))
    return [join_path(folder, n) for n in names if n.lower().endswith(READERS)]
