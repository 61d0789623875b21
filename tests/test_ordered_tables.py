"""Listings with the most frequent first: positions, and the order of the written files."""

import csv
import glob
import os

import frames
from wardqc import contracts as K
from wardqc.operators.profile import name_category_pairs
from wardqc.operators.ranking import with_position
from wardqc.plans import jobs
from wardqc.plans.oracle import reference_sql
from wardqc.sources import sinks


def lines(folder):
    """All rows of a CSV folder, its files in order of their names."""
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, newline="") as f:
            yield from csv.DictReader(f)


def test_equal_sizes_share_a_position(spark):
    rows = [("a", n) for n in (5, 3, 3, 1)] + [("b", 7)]
    found = with_position(spark.createDataFrame(rows, "g string, n long"), ["g"], "n").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 4), ("a", 3, 2), ("a", 3, 2), ("a", 5, 1), ("b", 7, 1)]


def test_listings_and_their_written_order(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    found = jobs.ordered_report_tables(spark, folder, str(tmp_path)).toPandas()
    sql = reference_sql()
    want = frames.duck(folder).execute(f"""
        WITH listing AS (
          SELECT table_name, 'missingness' AS listing, column_name, NULL AS name, NULL AS category, missing_count AS n, '' AS g FROM ({sql["missingness_all"]})
          UNION ALL SELECT table_name, 'mappings', name_column, name, category, counts, name_column FROM ({sql["name_category_mapping_all"]}))
        SELECT table_name, listing, column_name, name, category, n, rank() OVER (PARTITION BY table_name, listing, g ORDER BY n DESC)::INTEGER AS position FROM listing
    """).df()
    frames.assert_same_rows(found, want)
    for table, contract in K.DATA_TABLES.items():
        missing = [int(r["missing_count"]) for r in lines(tmp_path / f"{table}_missingness")]
        assert missing == sorted(missing, reverse=True) and len(missing) == len(contract.columns)
        names = [n for n, _ in name_category_pairs(contract.column_names)]
        order = [(next(i for i, n in enumerate(names) if r[n] or r[n.replace("_name", "_category")]), -int(r["counts"])) for r in lines(tmp_path / f"{table}_mappings")]
        assert order == sorted(order) and len(order) == ((found.table_name == table) & (found.listing == "mappings")).sum()


def test_empty_text_and_null_are_told_apart_in_a_csv_folder(spark, tmp_path):
    rows = [("", 1), (None, 2), (' a, "b"\nc ', 3), ("\\", 4)]
    path = sinks.write_csv(spark.createDataFrame(rows, "label string, n int"), str(tmp_path / "t"))
    assert sorted(((r.label, int(r.n)) for r in sinks.read_written_csv(spark, path).collect()), key=lambda r: r[1]) == rows
