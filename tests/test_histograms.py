import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wardqc.operators import histograms


def bins_of(spark, values, bins=30):
    df = spark.createDataFrame([("c", v) for v in values], "c string, v double")
    return histograms.category_histogram(df, "c", "v", bins).orderBy("bin").collect()


def test_constant_group_is_widened(spark):
    rows = bins_of(spark, [5.0, 5.0])
    assert rows[0].bin_lower == 4.5 and rows[-1].bin_upper == 5.5
    assert [r.bin for r in rows if r.n] == [15] and sum(r.n for r in rows) == 2


def test_temperatures_match_numpy(spark):
    vals = [round(32.0 + i / 10, 1) for i in range(121)]
    rows = bins_of(spark, vals)
    counts, _ = np.histogram(vals, bins=30)
    assert [r.n for r in rows] == list(counts)


def test_groups_without_finite_values_give_no_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", float("nan")), ("b", 1.0), (None, 3.0)], "c string, v double")
    got = histograms.category_histogram(df, "c", "v", 5).collect()
    assert {r.category for r in got} == {"b"} and len(got) == 5


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_counts_equal_numpy_histogram(spark, values):
    rows = bins_of(spark, values, 20)
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, _ = np.histogram(values, bins=20, range=(lo, hi))
    assert sum(r.n for r in rows) == len(values)
    assert [r.n for r in rows] == list(counts)


def test_measure_histogram_filters_device_and_mode(spark):
    df = spark.createDataFrame(
        [("IMV", "a", 1.0, 10.0), ("IMV", "b", 2.0, None), ("NIPPV", "a", 100.0, 5.0)],
        "device_category string, mode_category string, m1 double, m2 double",
    )
    got = histograms.measure_histogram(df, ["m1", "m2"], "IMV", bins=4).collect()
    assert {(r.category, sum(x.n for x in got if x.category == r.category)) for r in got} == {("m1", 2), ("m2", 1)}
    only_a = histograms.measure_histogram(df, ["m1"], "IMV", mode="a", bins=4).collect()
    assert sum(r.n for r in only_a) == 1
