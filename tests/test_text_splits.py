"""Text files read in many splits equal the same files read whole."""

import csv
import random

import pytest

from wardqc.sources import csv_records
from wardqc.sources.text_tables import fixed_width_spans, read_csv, used_positions


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(path, rows, line_end):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator=line_end).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_values_with_line_breaks_survive_every_split(spark, tmp_path, small_splits, line_end):
    # Made-up comments with breaks, quotes and commas; some are longer than a split.
    rng = random.Random(5)
    pieces = ["x", "\n", "\n\n", ",", '"', '""', " ", "ü", "note,\n\"quoted\"\n"]
    folder = tmp_path / "notes.csv"
    folder.mkdir()
    want = []
    for name in ("a", "b"):
        rows = [[f"{name}{i}", "k" + "".join(rng.choices(pieces, k=rng.choice([0, 3, 30]))) + "k", str(i)] for i in range(150)]
        rows[70][1] = "k" + "long\n" * 500 + "k"
        write(folder / name, [["id", "free\ntext", "n"], *rows], line_end)
        want += rows
    records = csv_records.records(spark, str(folder))
    assert spark.read.text(str(folder)).rdd.getNumPartitions() > 10
    assert records.where("is_header").count() == 2
    got = read_csv(spark, str(folder))
    assert got.columns == ["id", "free\ntext", "n"]
    assert sorted([r[0], r[1], str(r[2])] for r in got.collect()) == sorted(want)


def test_quotes_inside_unquoted_values_are_read_from_the_start(spark, tmp_path):
    path = tmp_path / "tubes.csv"
    path.write_text('id,size,note\n1,5" tube,plain\n2,7,"two\nlines"\n3,6" tube,plain\n')
    got = read_csv(spark, str(path))
    assert sorted(tuple(r) for r in got.collect()) == [(1, '5" tube', "plain"), (2, "7", "two\nlines"), (3, '6" tube', "plain")]


def test_short_rows_blank_lines_and_headers_alone(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text('id,a,b\n1,"x\ny"\n\n2,,""\n')
    assert sorted(tuple(r) for r in read_csv(spark, str(path)).collect()) == [(1, "x\ny", None), (2, None, None)]
    path = tmp_path / "header.csv"
    path.write_text('id,"a\nb"\n')
    assert read_csv(spark, str(path)).collect() == []


def test_used_positions_equal_those_found_line_by_line(spark, tmp_path):
    rng = random.Random(7)
    lines = ["".join(rng.choice("x   \t") if i % 9 else " " for i in range(rng.choice([0, 3, 61, 130, 200]))) for _ in range(6)] + ["é  😀 y"]
    frame = spark.createDataFrame([(x + "\r",) for x in lines], "value string")
    assert fixed_width_spans([used_positions(frame)]) == fixed_width_spans(lines)
    plan = frame.select("value").limit(0)
    assert used_positions(plan) == ""
