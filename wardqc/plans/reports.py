"""Jobs that also write their result as a CSV folder, in a new report folder of each run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc.plans import jobs
from wardqc.session import join_path, run_dir
from wardqc.sources import sinks

log = logging.getLogger(__name__)


def written(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    """The result, written first as a table, so that it is computed once, and then as the CSV folder `name`."""
    folder = run_dir(spark, "report")
    result = sinks.write_table(result, join_path(folder, f"{name}.parquet"))
    path = sinks.write_csv(result, join_path(folder, name))
    log.info("wrote %s", path)
    return result


def vital_category_summary(spark, folder):
    return written(spark, jobs.vital_category_summary(spark, folder), "vitals_category_summary_stats")


def lab_category_summary(spark, folder):
    return written(spark, jobs.lab_category_summary(spark, folder), "labs_category_summary_stats")


def medication_dose_summary(spark, folder):
    return written(spark, jobs.medication_dose_summary(spark, folder), "medication_admin_continuous_category_summary_stats")


def describe_labs_all(spark, folder):
    return written(spark, jobs.describe_labs_all(spark, folder), "labs_summary_statistics")


def describe_respiratory_numeric(spark, folder):
    return written(spark, jobs.describe_respiratory_numeric(spark, folder), "respiratory_support_summary_statistics")


def device_counts(spark, folder):
    return written(spark, jobs.device_counts(spark, folder), "respiratory_support_device_category_histogram")


def device_mode_measure_summary(spark, folder):
    return written(spark, jobs.device_mode_measure_summary(spark, folder), "respiratory_support_mode_summary_stats")


def lab_outlier_summary(spark, folder):
    return written(spark, jobs.lab_outlier_summary(spark, folder), "labs_outliers")


def mapping_union_patient(spark, folder):
    return written(spark, jobs.mapping_union_patient(spark, folder), "patient_mappings")


def adt_overlapping_stays(spark, folder):
    return written(spark, jobs.adt_overlapping_stays(spark, folder), "adt_overlapping_admissions")


def sample_vitals_percent(spark, folder):
    """The sampled rows; their number is logged and written as `vitals_sample_size`."""
    sample = jobs.sample_vitals_percent(spark, folder)
    size = written(spark, sample.agg(F.count("*").alias("sampled_rows")), "vitals_sample_size")
    log.info("sampled %d rows", size.first()["sampled_rows"])
    return sample
