"""Physical plan shapes that the jobs rely on for large data."""

import os
import re

import pytest

from wardqc.plans import jobs


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def scans(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_masking_is_one_projection_without_shuffle_or_join(spark, folder):
    plan = executed_plan(jobs.mask_vital_outliers(spark, folder))
    assert "Exchange" not in plan and "Join" not in plan
    assert scans(plan, "vitals") == 1


@pytest.mark.parametrize("job,table", [
    ("vital_category_summary", "vitals"),
    ("vital_histograms", "vitals"),
    ("device_measure_summary", "respiratory_support"),
    ("medication_dose_summary", "medication_admin_continuous"),
])
def test_summaries_scan_their_table_once(spark, folder, job, table):
    plan = executed_plan(getattr(jobs, job)(spark, folder))
    assert scans(plan, table) == 1
    assert "ReusedExchange" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = executed_plan(jobs.vital_outlier_totals(spark, folder))
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert re.sub(r"#\d+", "", columns) == "vital_category,vital_value"


def test_python_runs_only_in_the_similarity_scorer(spark, folder):
    coverage = executed_plan(jobs.vital_category_coverage(spark, folder))
    assert "MapInPandas" in coverage or "MapInArrow" in coverage
    for job in ("vital_category_summary", "adt_overlapping_stays", "lab_outlier_summary", "qc_patient_report"):
        plan = executed_plan(getattr(jobs, job)(spark, folder))
        assert "Python" not in plan and "MapIn" not in plan


def test_overlap_window_is_keyed_by_patient_and_day(spark, folder):
    plan = executed_plan(jobs.adt_overlapping_stays(spark, folder))
    windows = re.findall(r"Window \[[^\n]*?\], \[([^\]]*)\]", plan)
    assert windows and any("__b" in w and "__p" in w for w in windows)
