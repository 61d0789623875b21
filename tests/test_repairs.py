"""Results that must not depend on rule counts, file layout or physical plans."""

import pytest
from pyspark.sql import functions as F

from wardqc.functions import values
from wardqc.operators import ranges, vocabulary
from wardqc.operators.stats import quantiles_from_counts, value_counts
from wardqc.plans import reports
from wardqc.sources import sinks, text_tables


def test_csv_round_trip_keeps_quotes_line_breaks_and_spaces(spark, tmp_path):
    rows = [('say "x", ok', 1), (" HR ", 2), ("two\nlines", 3), ("plain", 4)]
    path = sinks.write_csv(spark.createDataFrame(rows, "name string, n long"), str(tmp_path / "labels"))
    back = text_tables.read_csv(spark, path)
    assert sorted((r.name, r.n) for r in back.collect()) == sorted(rows)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_do_not_depend_on_exchange_reuse(spark, reuse):
    df = spark.range(400_000).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        row = quantiles_from_counts(value_counts(df, ["g"], F.col("v")), ["g"]).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (row["__q0"], row["__q1"], row["__q2"]) == (99_999.75, 199_999.5, 299_999.25)


def test_many_rules_act_like_few(spark):
    n = 20_001
    rules = spark.range(n).select(F.lit("vitals").alias("rule_set"), F.concat(F.lit("c"), "id").alias("category"),
                                  F.lit(0.0).alias("lower_limit"), F.lit(1.0).alias("upper_limit"))
    limits = ranges.rule_limits(rules, "vitals")
    assert len(limits.keys()) == n
    df = spark.createDataFrame([("c7", 2.0, 3.0), ("x", 2.0, 0.5)], "category string, v double, c9 double")
    masked = {r.category: (r.v, r.c9) for r in ranges.mask_outliers_long(df, limits, "category", "v").collect()}
    assert masked == {"c7": (None, 3.0), "x": (2.0, 0.5)}
    assert ranges.outlier_totals_wide(df, limits).first()["outlier_cells"] == 1
    labels = spark.createDataFrame([("c7",)], "label string")
    assert vocabulary.category_coverage(spark, labels, "label", limits.keys()).count() == n


def test_fixed_width_spans_cover_late_wide_values(spark, tmp_path):
    lines = ["id    name", *(f"{i % 10:<6}ab" for i in range(300)), "12345 abcdefgh"]
    (tmp_path / "t.fst").write_text("\n".join(lines) + "\n")
    got = text_tables.read_fixed_width(spark, str(tmp_path / "t.fst"))
    assert got.where("id = 12345").first()["name"] == "abcdefgh" and got.count() == 301


def test_long_fractions_are_cut_not_rounded(spark):
    df = spark.createDataFrame([("67.9999999999",), ("-0.5",), ("90+",)], "age string")
    assert [r[0] for r in df.select(values.to_long("age", df.schema["age"].dataType)).collect()] == [67, 0, None]


def test_reports_write_what_they_return(spark, odd, monkeypatch):
    paths = []
    write = sinks.write_csv
    monkeypatch.setattr(sinks, "write_csv", lambda df, path: paths.append(path) or write(df, path))
    for job in (reports.device_counts, reports.mapping_union_patient, reports.lab_outlier_summary):
        returned = job(spark, odd)
        back = spark.read.options(header=True, multiLine=True, **sinks.CSV_TEXT).csv(paths[-1])
        assert back.columns == returned.columns and back.count() == returned.count()
