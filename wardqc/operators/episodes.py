"""Stays that are linked to one another, as after a transfer, grouped into episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardqc.sources.sinks import WorkTables


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every id in `links` (a, b) that is linked to another; ids joined by any chain share a group.

    Each round merges every group with one neighbour, the first in an order by
    hash, so that long chains and rings shrink as fast as stars.  An id with
    very many links needs one minimum only.  What a round leaves is written, and
    dropped after the next one.
    """
    work, n = WorkTables(links.sparkSession, "linked-groups"), 0

    def hashed(c: str) -> Column:
        return F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("id"))

    open_links = work.write(links.where("a <> b").select("a", "b").distinct(), "links-0")
    ids = open_links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    groups = work.write(ids.select("id", F.col("id").alias("group")), "groups-0")
    while not open_links.isEmpty():
        n += 1
        ends = open_links.unionAll(open_links.select("b", "a"))
        merged = ends.groupBy("a").agg(F.min(hashed("b")).alias("first")).select("a", F.least("first", hashed("a"))["id"].alias("into"))
        merged = work.write(merged, f"merged-{n}")
        moved = groups.join(merged.withColumnRenamed("a", "group"), "group", "left")
        groups = work.write(moved.select("id", F.coalesce("into", "group").alias("group")), f"groups-{n}")
        one = open_links.join(merged, "a").select("b", F.col("into").alias("x"))
        both = one.join(merged.select(F.col("a").alias("b"), F.col("into").alias("y")), "b").where("x <> y")
        both = both.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        open_links = work.write(both, f"links-{n}")
        work.drop(f"groups-{n - 1}", f"links-{n - 1}", f"merged-{n}")
    work.drop(f"links-{n}")
    return groups


def episodes(stays: DataFrame, stay: str, linked: str, patient: str, start: str, end: str) -> DataFrame:
    """One row per stay with its episode: the smallest stay id in it, its stays and patients, its start and end.

    Links work in both directions and through ids that have no row.  The end
    is NULL while any stay of the episode has none.
    """
    groups = linked_groups(stays.where(F.col(linked).isNotNull()).select(F.col(stay).alias("a"), F.col(linked).alias("b")))
    one = stays.groupBy(stay).agg(F.min(start).alias("start"), F.max(end).alias("end"), F.count_if(F.col(end).isNull()).alias("open"))
    grouped = one.join(groups.withColumnRenamed("id", stay), stay, "left").withColumn("group", F.coalesce("group", stay))
    people = stays.select(stay, patient).distinct().join(groups.withColumnRenamed("id", stay), stay, "left")
    people = people.groupBy(F.coalesce("group", stay).alias("group")).agg(F.count_distinct(patient).alias("patients"))
    whole = grouped.groupBy("group").agg(
        F.min(stay).alias("episode_id"), F.count("*").alias("stays"), F.min("start").alias("episode_start"),
        F.when(F.sum("open") == 0, F.max("end")).alias("episode_end"))
    return grouped.select(stay, "group").join(whole.join(people, "group"), "group").select(
        stay, "episode_id", "stays", "patients", "episode_start", "episode_end")
