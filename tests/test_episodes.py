"""Linked stays: long chains, rings, stars, links through unknown ids and stays that mix patients."""

import datetime as dt

from wardqc.operators import episodes

SCHEMA = "stay string, linked string, patient string, start timestamp, end timestamp"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def run(spark, rows):
    found = episodes.episodes(spark.createDataFrame(rows, SCHEMA), "stay", "linked", "patient", "start", "end")
    return {r["stay"]: r for r in found.collect()}


def test_links_of_every_shape(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}", "p1", day(i), day(i + 1)) for i in range(120)]
    star = [(f"s{i:03}", "unknown", f"p{i % 2}", day(i), None if i == 7 else day(i + 1)) for i in range(50)]
    ring = [("r1", "r2", "p", day(0), day(1)), ("r2", "r3", "p", None, day(9)), ("r3", "r1", "p", day(2), day(3))]
    alone = [("x", "x", "p", day(0), day(1)), ("y", None, "p", day(0), None)]
    rows = chain + star + ring + alone
    got = run(spark, rows + rows[::3])
    assert len(got) == len(rows)
    assert {got[r[0]]["episode_id"] for r in chain} == {"c000"} and got["c050"]["stays"] == 120
    assert {got[r[0]]["episode_id"] for r in star} == {"s000"} and got["s001"]["patients"] == 2 and got["s001"]["episode_end"] is None
    assert {(got[r]["episode_id"], got[r]["stays"], got[r]["episode_start"], got[r]["episode_end"]) for r in ("r1", "r2", "r3")} == {
        ("r1", 3, day(0), day(9))}
    assert (got["x"]["episode_id"], got["x"]["stays"], got["y"]["episode_id"]) == ("x", 1, "y")


def test_no_links_and_no_stays(spark):
    assert run(spark, [("a", None, "p", day(0), day(1))])["a"]["episode_id"] == "a"
    assert run(spark, []) == {}
