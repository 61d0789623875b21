from wardqc.operators import profile


def test_duplicates_compare_nulls_and_nan_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (1, 2)], "a int, b int")
    assert profile.duplicate_count(df).first().duplicate_rows == 2
    df = spark.createDataFrame([(float("nan"), "x"), (float("nan"), "x"), (1.0, "x "), (1.0, "x")], "a double, b string")
    assert tuple(profile.duplicate_count(df).first()) == (4, 1)


def test_missingness_counts_nan_and_not_empty_strings(spark):
    df = spark.createDataFrame([(None, ""), (float("nan"), None), (1.0, "a")], "v double, s string")
    got = {r.column_name: (r.missing_count, r.missing_pct) for r in profile.missingness(df).collect()}
    assert got == {"v": (2, 200 / 3), "s": (1, 100 / 3)}
    empty = spark.createDataFrame([], "v double")
    assert [tuple(r) for r in profile.missingness(empty).collect()] == [("v", 0, None)]


def test_overview_counts_exact_distinct_ids(spark):
    df = spark.createDataFrame([("007", "h1"), ("7", "h1"), (None, "h2"), ("007", None)],
                               "patient_id string, hospitalization_id string")
    assert tuple(profile.table_overview(df).first()) == (4, 2, 2)
    only = spark.createDataFrame([("h1",)], "hospitalization_id string")
    assert tuple(profile.table_overview(only).first()) == (1, None, 1)


def test_name_category_mapping_and_union(spark):
    df = spark.createDataFrame(
        [("Black", "black", "M", "male"), ("Black", "black", None, "male"), ("blk", "black", "M", "male")],
        "race_name string, race_category string, sex_name string, sex_category string",
    )
    assert profile.name_category_pairs(df.columns + ["lab_type_name"]) == [("race_name", "race_category"),
                                                                          ("sex_name", "sex_category")]
    m = profile.name_category_mapping(df)
    got = sorted(tuple(r) for r in m.collect())
    assert got == [("race_name", "race_category", "Black", "black", 2), ("race_name", "race_category", "blk", "black", 1),
                   ("sex_name", "sex_category", "M", "male", 2)]
    stacked = profile.mapping_union(m, profile.name_category_pairs(df.columns)).collect()
    assert sorted(tuple(r) for r in stacked if r.sex_name) == [(None, None, "M", "male", 2)]


def test_preview_is_deterministic_and_drawn_from_input(spark):
    rows = [(i % 7, f"r{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    first = [tuple(r) for r in profile.preview(df).collect()]
    second = [tuple(r) for r in profile.preview(df.repartition(3)).collect()]
    assert first == second and len(first) == 5 and all(r in rows for r in first)


def test_sample_is_seeded_and_bounded(spark):
    df = spark.range(20000).repartition(4)
    a = profile.sample_percent(df, 10, seed=0)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in profile.sample_percent(df, 10, seed=0).collect())
    n = a.count()
    assert abs(n - 2000) <= 5 * (0.09 * 20000) ** 0.5 + 1
    assert profile.sample_percent(df, 100).count() == 20000


def test_describe_all_text_and_times(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('b', TIMESTAMP'2024-01-01 00:00:00'), ('a', TIMESTAMP'2024-01-03 00:00:00'),"
        " ('b', NULL), ('a', TIMESTAMP'2024-01-02 00:00:00'), (NULL, NULL) AS t(s, ts)"
    )
    got = {r.column_name: r for r in profile.describe_all(df).collect()}
    s, ts = got["s"], got["ts"]
    assert (s["count"], s.unique, s.top, s.freq) == (4, 2, "a", 2)
    assert ts["count"] == 3 and ts.unique is None
    assert ts.ts_median.day == 2 and ts.ts_q1.hour == 12 and ts.ts_min.day == 1 and ts.ts_max.day == 3


def test_key_sample_keeps_whole_groups_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"p{i % 500}", i) for i in range(5000)], "patient_id string, i int")
    a = profile.sample_percent(df, 20, seed=3, keys=["patient_id"])
    b = profile.sample_percent(df.repartition(7), 20, seed=3, keys=["patient_id"])
    kept = {r.patient_id for r in a.collect()}
    assert kept == {r.patient_id for r in b.collect()}
    assert a.count() == 10 * len(kept) and 50 <= len(kept) <= 150
