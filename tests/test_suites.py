import os
import shutil

from wardqc.plans import dataset, jobs, suites

TABLES = ["adt", "hospitalization", "labs", "medication_admin_continuous", "microbiology_culture", "patient",
          "patient_assessments", "patient_position", "respiratory_support", "vitals", "outlier_thresholds"]


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_vitals_suite_order_and_statuses(spark, odd, tmp_path):
    rep = suites.run_suite(spark, "vitals", read(spark, odd, "vitals"), rules=read(spark, odd, "outlier_thresholds"),
                           out_dir=str(tmp_path))
    rows = rep.findings.orderBy("seq").collect()
    assert [r.check_name for r in rows] == ["duplicates", "types", "required_columns", "categories", "outliers",
                                            "missingness"]
    assert all(r.status in ("pass", "warn") for r in rows)
    assert {"vitals_validation_results", "vitals_missingness", "vitals_mappings", "vitals_category_summary_stats",
            "vitals_histogram_bins"} <= set(rep.written)


def test_adt_without_parent_skips_overlaps(spark, odd):
    rep = suites.run_suite(spark, "adt", read(spark, odd, "adt"))
    got = {r.check_name: (r.status, r.n) for r in rep.findings.collect()}
    assert got["overlaps"] == ("skipped", None)
    assert got["required_columns"] == ("warn", 1)


def test_dataset_run_reports_absent_and_failing_tables_and_restarts(spark, odd, tmp_path, monkeypatch):
    src = tmp_path / "in"
    src.mkdir()
    for t in TABLES:
        if t != "patient":
            shutil.copy(os.path.join(odd, f"{t}.parquet"), src / f"{t}.parquet")
    # A made-up broken table: a map column cannot be grouped, so the suite fails while running.
    spark.sql("SELECT '1' AS hospitalization_id, map('a', 1) AS m").write.parquet(str(src / "patient_position.parquet"),
                                                                                  mode="overwrite")
    paths = [str(src / f"{t}.parquet") for t in TABLES if t != "patient"]
    out = str(tmp_path / "out")
    got = {(r.table_name, r.check_name): (r.status, r.n) for r in dataset.run_dataset(spark, paths, out).collect()}
    assert got[("patient", "table")] == ("skipped", None)
    assert got[("patient_position", "suite")] == ("error", None)
    assert got[("vitals", "outliers")][0] in ("pass", "warn")

    ran = []
    run_suite = suites.run_suite
    monkeypatch.setattr(suites, "run_suite", lambda spark, table, *a, **k: ran.append(table) or run_suite(spark, table, *a, **k))
    shutil.copy(os.path.join(odd, "patient.parquet"), src / "patient.parquet")
    again = {(r.table_name, r.check_name): (r.status, r.n)
             for r in dataset.run_dataset(spark, [*paths, str(src / "patient.parquet")], out).collect()}
    assert sorted(ran) == ["patient", "patient_position"]
    assert again[("patient_position", "suite")] == ("error", None)
    assert ("patient", "table") not in again and again[("patient", "duplicates")][0] in ("pass", "warn")
    assert {k: v for k, v in again.items() if k[0] != "patient"} == {k: v for k, v in got.items() if k[0] != "patient"}


def test_dataset_run_survives_absent_and_corrupt_files(spark, odd, tmp_path):
    for t in TABLES[3:]:
        shutil.copy(os.path.join(odd, f"{t}.parquet"), tmp_path / f"{t}.parquet")
    (tmp_path / "adt.parquet").write_bytes(b"made up for the test: not a Parquet file")
    got = {(r.table_name, r.check_name): r.status for r in jobs.qc_dataset_run(spark, str(tmp_path)).collect()}
    assert got[("adt", "suite")] == "error" and got[("labs", "table")] == "skipped"
    assert got[("vitals", "duplicates")] in ("pass", "warn")
