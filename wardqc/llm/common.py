"""Helpers shared by the corpus operators: folds, written tables, training samples and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardqc.session import run_dir


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo `folds`; 0 where the id is null."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    joins see plain scans, whose hot keys adaptive execution can split.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_sample(rows: DataFrame, by: str, key: str, size: int) -> DataFrame:
    """About `size` rows for each value of `by`, chosen by a hash of `key`, with the `weight` each stands for.

    `by` takes few values; rows where it is null are left out.  The hash keeps
    the number of rows close to `size`, whatever the table's size, as long as no key has many rows.
    """
    rows = rows.where(F.col(by).isNotNull())
    counts = {r[by]: r["n"] for r in rows.groupBy(by).agg(F.count("*").alias("n")).collect()}
    share = F.coalesce(*(F.when(F.col(by) == v, F.lit(min(1.0, size / n))) for v, n in counts.items()), F.lit(0.0))
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.withColumn("weight", F.try_divide(F.lit(1.0), share)).where(draw < share)


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as links (a, b) of long ids.

    Returns (node, root), one row for every node that has a link to another
    node; all nodes of a component share one root, which is one of them.
    Each round hooks every node to its first neighbour in a pseudo-random order
    and replaces the links by links between those, so the graph shrinks by a
    constant factor a round whatever its shape.  Nothing is gathered by node
    except one minimum.
    """

    def ranked(c: str) -> Column:
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("n"))

    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    placed = None
    while placed is None or not links.isEmpty():
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("m"))
        parent = materialize(first.select(F.col("a").alias("node"), F.least("m", ranked("a"))["n"].alias("up")), "parents")
        if placed is None:
            placed = parent.select("node", F.col("up").alias("root"))
        else:
            moved = placed.join(parent.withColumnRenamed("node", "root"), "root", "left")
            placed = materialize(moved.select("node", F.coalesce("up", "root").alias("root")), "roots")
        left = parent.select(F.col("node").alias("a"), F.col("up").alias("x"))
        right = parent.select(F.col("node").alias("b"), F.col("up").alias("y"))
        met = links.join(left, "a").join(right, "b").where("x <> y")
        links = materialize(met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return placed
