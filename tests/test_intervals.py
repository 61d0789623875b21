import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardqc.operators import intervals

SCHEMA = "patient_id string, location_name string, location_category string, in_dttm timestamp, out_dttm timestamp"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def h(x):
    return None if x is None else T0 + dt.timedelta(hours=x)


def overlaps(spark, rows, **kw):
    df = spark.createDataFrame([(p, n, c, h(a), h(b)) for p, n, c, a, b in rows], SCHEMA)
    return intervals.interval_overlaps(df, **kw).collect()


def test_long_stay_covering_two_is_reported_once(spark):
    got = overlaps(spark, [("p", "A", "ICU", 0, 10), ("p", "B", "Ward", 1, 2), ("p", "C", "OR", 3, 4)])
    assert [(r.location_name, r.next_location_name) for r in got] == [("A", "B")]


def test_touching_and_same_location_do_not_overlap(spark):
    assert overlaps(spark, [("p", "A", "ICU", 0, 1), ("p", "B", "Ward", 1, 2)]) == []
    assert overlaps(spark, [("p", "A", "ICU", 0, 5), ("p", "A", "ICU", 1, 2)]) == []


def test_null_names_differ_from_values_and_equal_each_other(spark):
    got = overlaps(spark, [("p", None, "ICU", 0, 5), ("p", "B", "Ward", 1, 2)])
    assert len(got) == 1 and got[0].next_location_category == "Ward"
    assert overlaps(spark, [("p", None, "ICU", 0, 5), ("p", None, "Ward", 1, 2)]) == []


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p1", "p2", None]), st.sampled_from(["A", "B", None]),
                          st.sampled_from(["ICU", "Ward"]), st.one_of(st.none(), st.integers(0, 200)),
                          st.one_of(st.none(), st.integers(0, 220))), max_size=25),
       st.sampled_from([3600 * 1_000_000, 24 * 3600 * 1_000_000]))
def test_bucketed_window_equals_brute_force(spark, rows, bucket):
    got = overlaps(spark, rows, bucket_micros=bucket)
    mine = sorted(((r.patient_id, r.location_name, r.location_category, r.next_location_name,
                    r.next_location_category, r.in_dttm, r.out_dttm, r.next_in_dttm) for r in got), key=repr)
    conv = [(p, n, c, h(a), h(b)) for p, n, c, a, b in rows]

    def key(r):
        return (r[3] is None, r[3] or T0, r[4] is None, r[4] or T0, r[1] is None, r[1] or "", r[2])

    want = []
    by = {}
    for r in conv:
        if r[0] is not None:
            by.setdefault(r[0], []).append(r)
    for p, rs in by.items():
        rs.sort(key=key)
        for a, b in zip(rs, rs[1:]):
            if a[4] is not None and b[3] is not None and a[4] > b[3] and a[1] != b[1]:
                want.append((p, a[1], a[2], b[1], b[2], a[3], a[4], b[3]))
    norm = lambda rows: sorted([tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r)
                                for r in rows], key=repr)
    assert norm(mine) == norm([tuple((x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x) for x in r)
                               for r in want])


def test_attach_parent_key(spark):
    adt = spark.createDataFrame([("h1", "ICU"), ("h1", "ICU"), ("h2", "OR"), (None, "ER")],
                                "hospitalization_id string, location_category string")
    parent = spark.createDataFrame([("h1", "p1"), ("h1", "p1"), (None, "p9"), ("h3", "p3")],
                                   "hospitalization_id string, patient_id string")
    got = sorted((r.hospitalization_id or "", r.patient_id or "") for r in
                 intervals.attach_parent_key(adt, parent).collect())
    assert got == [("", ""), ("h1", "p1"), ("h1", "p1"), ("h2", "")]
    with pytest.raises(intervals.ParentKeyError):
        intervals.attach_parent_key(adt, None)
    with pytest.raises(intervals.ParentKeyError):
        intervals.attach_parent_key(adt, parent.where("hospitalization_id = 'h3'"))
