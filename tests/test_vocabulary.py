import random

from wardqc.functions import similarity
from wardqc.functions.similarity import partial_score
from wardqc.operators import vocabulary


def test_partial_scores():
    assert partial_score("pt", "ptt") == 100
    assert partial_score("bilirubin_conjugated", "bilirubin_unconjugated") == 90
    assert partial_score("sbp", "dbp") == 67
    assert partial_score("", "x") == 0
    assert partial_score("abc", "abc") == 100


def test_coverage_classifies_present_similar_missing(spark):
    df = spark.createDataFrame([("SBP",), ("heart_rate",), ("weight_kg",), (None,), ("Temp_C",)], "c string")
    expected = ["sbp", "heart_rate", "weight_kg (adult)", "temp_c", "respiratory_rate"]
    got = {r.category: r for r in vocabulary.category_coverage(spark, df, "c", expected).collect()}
    assert got["sbp"].status == "present" and got["sbp"].closest == "sbp" and got["sbp"].score == 100
    assert got["temp_c"].status == "present"
    assert got["weight_kg (adult)"].status == "similar" and got["weight_kg (adult)"].closest == "weight_kg"
    assert got["respiratory_rate"].status == "missing"


def test_closest_ties_go_to_alphabetically_first_and_no_candidates_give_null(spark):
    labels = spark.createDataFrame([("ptt",), ("apt",)], "label string")
    got = {r.expected: r for r in vocabulary.closest_category(spark, ["pt"], labels).collect()}
    assert (got["pt"].closest, got["pt"].score) == ("apt", 100)
    empty = spark.createDataFrame([], "label string")
    got = vocabulary.closest_category(spark, ["pt"], empty).collect()
    assert [(r.expected, r.closest, r.score) for r in got] == [("pt", None, None)]


def test_location_presence_is_exact(spark):
    df = spark.createDataFrame([("ICU",), ("icu",), ("ER",), ("ER",), (None,)], "location_category string")
    got = {r.location_category: (r.present, r.rows) for r in
           vocabulary.category_presence(df, "location_category", ["ER", "OR", "ICU", "Ward", "Other"]).collect()}
    assert got == {"ER": (True, 2), "OR": (False, 0), "ICU": (True, 1), "Ward": (False, 0), "Other": (False, 0)}


def test_skipping_hopeless_labels_changes_no_score(monkeypatch):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcde_", k=rng.randint(0, 12))) for _ in range(120)]
    plain = []
    for e in words[:25]:
        best = min((-partial_score(e, c), c) for c in words)
        plain.append((e, best[1], -best[0]))
    calls = []
    monkeypatch.setattr(similarity, "partial_score", lambda e, c: calls.append(c) or partial_score(e, c))
    assert similarity.best_matches(words[:25], words) == plain
    assert len(calls) < 25 * len(words) / 3
