"""The stay that covers a reading, and distances between quarters, against plain versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wardqc.operators.covering import latest_covering
from wardqc.operators.crosswalk import label_crosswalk
from wardqc.operators.drift import drift_by_quarter

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


def test_latest_covering_stay_equals_a_plain_search(spark):
    rng = random.Random(4)
    stays = [("busy" if rng.random() < 0.7 else str(rng.randrange(5)), a, rng.choice([None, a, a + rng.randrange(-5, 400), a + 2]), rng.choice("ab"), rng.choice(["x", "y", None]))
             for a in [rng.randrange(0, 2000) for _ in range(250)]]
    stays += stays[:20] + [("busy", None, 5000, "a", "x"), ("unseen", 0, None, "a", "x")]
    readings = [(i, "busy" if i % 2 else str(i % 7), rng.randrange(-50, 2600)) for i in range(1500)]

    def plain(key, t):
        covering = [(-a, h, c is None, c or "") for k, a, b, h, c in stays if k == key and a is not None and a <= t and (b is None or t < b)]
        _, h, none, c = min(covering, default=(0, None, True, ""))
        return (h, None if none else c) if covering else None

    events = spark.createDataFrame([(i, k, at(t)) for i, k, t in readings], "i int, k string, t timestamp")
    spans = spark.createDataFrame([(k, at(a), at(b), h, c) for k, a, b, h, c in stays], "k string, a timestamp, b timestamp, h string, c string")
    found = {r.i: r.covering and tuple(r.covering) for r in latest_covering(events, spans, "k", "t", "a", "b", ["h", "c"]).collect()}
    assert found == {i: plain(k, t) for i, k, t in readings}


@pytest.mark.parametrize("factor", [1, 1000])
def test_distance_between_quarters_equals_a_plain_version(spark, factor):
    rng = random.Random(2)
    quarters = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2025, 1, 1)]
    rows = [("a", q, float(factor * rng.randrange(-20, 20 + 10 * k))) for k, q in enumerate(quarters) for _ in range(200)]
    rows += [("b", quarters[0], 1.0), ("b", quarters[1], 1.0), ("b", quarters[2], 2.0 * factor), ("b", quarters[2], 3.0 * factor), ("c", quarters[1], 5.0)]
    found = drift_by_quarter(spark.createDataFrame(rows, "g string, quarter date, value double"), ["g"]).collect()

    def plain(g, quarter, earlier):
        x, y = ([v for h, q, v in rows if (h, q) == (g, want)] for want in (quarter, earlier))
        return len(x), len(y), max(abs(sum(a <= v for a in x) / len(x) - sum(a <= v for a in y) / len(y)) for v in x + y)

    assert {(r.g, r.quarter): (r.previous_quarter, r.n, r.previous_n, r.distance) for r in found} == {
        (g, q): (p, *plain(g, q, p)) for g in "ab" for p, q in zip(quarters, quarters[1:], strict=False)}


def test_labels_that_differ_in_case_and_space_share_a_category(spark):
    rows = [(" Heart  Rate", "hr"), ("heart rate", "hr"), ("HEART\tRATE\n", "HR"), ("heart rate", None), ("", "b"), ("", "a"), (None, "a"), ("never", None)]
    found = label_crosswalk(spark.createDataFrame(rows, "vital_name string, vital_category string")).collect()
    assert sorted(tuple(r)[1:] for r in found) == [("", "a", 2, 1, 1, 0), ("heart rate", "hr", 4, 2, 1, 1), ("never", None, 1, 0, 0, 1)]
    assert label_crosswalk(spark.range(3).select(F.col("id").cast("string"))).count() == 0
