"""Data-set jobs: each reads a folder of table files and returns one result DataFrame.

Every job takes ``(spark, folder)``, where the folder holds one Parquet file
per table (``<table>.parquet``).  The jobs are thin: they read, conform and
hand the frames to the operators, which hold all the logic.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc import contracts as K
from wardqc.functions.values import null_nan
from wardqc.operators import (
    covering, crosswalk, doses, drift, episodes, histograms, hourly, integrity, intervals, profile, ranges, ranking, reshape, schema,
    stats, text, timelines, vocabulary,
)
from wardqc.plans import cleaning, dataset, suites
from wardqc.session import join_path, run_dir
from wardqc.sources import sinks, tables


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_parquet(spark, tables.table_paths(folder, [name])[0])


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _per_table(spark, folder, fn) -> DataFrame:
    return _union([fn(name, read(spark, folder, name)).select(F.lit(name).alias("table_name"), "*")
                   for name in K.DATA_TABLES])


def _rules(spark, folder) -> DataFrame:
    return read(spark, folder, K.RULES_TABLE)


def _limits(spark, folder, rule_set) -> ranges.Limits:
    return ranges.rule_limits(_rules(spark, folder), rule_set)


def _vitals(spark, folder) -> DataFrame:
    return schema.conform_types(read(spark, folder, "vitals"), K.VITALS)


def _labs_numeric(spark, folder) -> DataFrame:
    labs = schema.conform_types(read(spark, folder, "labs"), K.LABS)
    return text.extract_numeric(labs, "lab_value", "lab_value_numeric")


def _respiratory(spark, folder) -> DataFrame:
    return schema.conform_types(read(spark, folder, "respiratory_support"), K.RESPIRATORY_SUPPORT)


def _flag_as_number(df: DataFrame) -> DataFrame:
    return df.withColumn("tracheostomy", F.col("tracheostomy").cast("double"))


# Loading and schema -----------------------------------------------------------

def load_dataset(spark, folder):
    """Rows and columns of each project table loaded by suffix and stem."""
    paths = tables.table_paths(folder, list(K.DATA_TABLES) + [K.RULES_TABLE])
    return tables.dataset_summary(tables.load_tables(spark, paths))


def validate_schema_all(spark, folder):
    parts = []
    for name, contract in K.DATA_TABLES.items():
        rows = schema.validation_rows(read(spark, folder, name).schema, contract)
        parts += [(name, *r) for r in rows]
    return spark.createDataFrame(parts, "table_name string, " + schema.VALIDATION_SCHEMA)


def required_columns_all(spark, folder):
    parts = []
    for name, contract in K.DATA_TABLES.items():
        parts += [(name, *r) for r in schema.required_rows(read(spark, folder, name).columns, contract)]
    return spark.createDataFrame(parts, "table_name string, " + schema.REQUIRED_SCHEMA)


def conform_hospitalization_types(spark, folder):
    return schema.conform_types(read(spark, folder, "hospitalization"), K.HOSPITALIZATION)


def conform_respiratory_types(spark, folder):
    return _respiratory(spark, folder)


def conform_patient_types(spark, folder):
    return schema.conform_types(read(spark, folder, "patient"), K.PATIENT)


# Profiles ------------------------------------------------------------------------

def missingness_all(spark, folder):
    return _per_table(spark, folder, lambda n, df: profile.missingness(schema.conform_types(df, K.DATA_TABLES[n])))


def duplicate_counts_all(spark, folder):
    return _per_table(spark, folder, lambda n, df: profile.duplicate_count(df))


def table_overview_all(spark, folder):
    return _per_table(spark, folder, lambda n, df: profile.table_overview(df))


def approx_table_overview(spark, folder):
    return _per_table(spark, folder, lambda n, df: profile.table_overview(df, approx=True))


def name_category_mapping_all(spark, folder):
    return _per_table(spark, folder, lambda n, df: profile.name_category_mapping(df))


def label_crosswalk_all(spark, folder, out_dir: str | None = None):
    """One standard label for each site label of every table, written as a table."""
    found = _per_table(spark, folder, lambda n, df: crosswalk.label_crosswalk(df))
    return sinks.write_table(found, join_path(out_dir or run_dir(spark, "crosswalk"), "label_crosswalk.parquet"))


def mapping_union_patient(spark, folder):
    patient = read(spark, folder, "patient")
    pairs = [(f"{p}_name", f"{p}_category") for p in K.PATIENT.pair_prefixes]
    return profile.mapping_union(profile.name_category_mapping(patient), pairs)


def preview_vitals(spark, folder):
    return profile.preview(read(spark, folder, "vitals"), 5)


def sample_vitals_percent(spark, folder):
    return profile.sample_percent(read(spark, folder, "vitals"), 10, seed=0)


def device_counts(spark, folder):
    return profile.value_counts(read(spark, folder, "respiratory_support"), "device_category")


# Range rules --------------------------------------------------------------------------

def normalize_threshold_rules(spark, folder):
    return ranges.normalize_rules(_rules(spark, folder))


def mask_vital_outliers(spark, folder):
    return ranges.mask_outliers_long(_vitals(spark, folder), _limits(spark, folder, "vitals"),
                                     "vital_category", "vital_value")


def vital_outlier_details(spark, folder):
    return ranges.outlier_details_long(
        _vitals(spark, folder), _limits(spark, folder, "vitals"), "vital_category", "vital_value",
        ["hospitalization_id", "recorded_dttm", "vital_category", "vital_value"],
    )


def vital_outlier_totals(spark, folder):
    return ranges.outlier_totals_long(_vitals(spark, folder), _limits(spark, folder, "vitals"),
                                      "vital_category", "vital_value")


def vital_outlier_summary(spark, folder):
    return ranges.outlier_summary_long(_vitals(spark, folder), _limits(spark, folder, "vitals"),
                                       "vital_category", "vital_value")


def sampled_vital_outlier_ratio(spark, folder):
    sampled = profile.sample_percent(_vitals(spark, folder), 10, seed=0)
    totals = ranges.outlier_totals_long(sampled, _limits(spark, folder, "vitals"), "vital_category", "vital_value")
    return totals.withColumnRenamed("total_rows", "sampled_rows")


LAB_KEEP = ["hospitalization_id", "lab_result_dttm", "lab_category", "lab_value", "lab_value_numeric"]


def mask_lab_outliers(spark, folder):
    masked = ranges.mask_outliers_long(_labs_numeric(spark, folder), _limits(spark, folder, "labs"),
                                       "lab_category", "lab_value_numeric")
    return masked.select(*LAB_KEEP)


def lab_outlier_details(spark, folder):
    return ranges.outlier_details_long(_labs_numeric(spark, folder), _limits(spark, folder, "labs"),
                                       "lab_category", "lab_value_numeric", LAB_KEEP)


def lab_outlier_totals(spark, folder):
    return ranges.outlier_totals_long(_labs_numeric(spark, folder), _limits(spark, folder, "labs"),
                                      "lab_category", "lab_value_numeric")


def lab_outlier_summary(spark, folder):
    return ranges.outlier_summary_long(_labs_numeric(spark, folder), _limits(spark, folder, "labs"),
                                       "lab_category", "lab_value_numeric")


def mask_respiratory_outliers(spark, folder):
    return ranges.mask_outliers_wide(_respiratory(spark, folder), _limits(spark, folder, "respiratory_support"))


def respiratory_outlier_details(spark, folder):
    return ranges.outlier_details_wide(_respiratory(spark, folder), _limits(spark, folder, "respiratory_support"),
                                       ["hospitalization_id", "recorded_dttm", "device_category"])


def respiratory_outlier_totals(spark, folder):
    return ranges.outlier_totals_wide(_respiratory(spark, folder), _limits(spark, folder, "respiratory_support"))


# Summaries --------------------------------------------------------------------------------

def vital_category_summary(spark, folder):
    return stats.category_summary(_vitals(spark, folder), "vital_category", "vital_value")


def approx_vital_category_summary(spark, folder):
    return stats.category_summary(_vitals(spark, folder), "vital_category", "vital_value", approx=True)


def vital_masked_summary(spark, folder):
    return stats.category_summary(mask_vital_outliers(spark, folder), "vital_category", "vital_value")


def lab_category_summary(spark, folder):
    return stats.category_summary(_labs_numeric(spark, folder), "lab_category", "lab_value_numeric")


def approx_lab_category_summary(spark, folder):
    return stats.category_summary(_labs_numeric(spark, folder), "lab_category", "lab_value_numeric", approx=True)


def medication_dose_summary(spark, folder):
    meds = schema.conform_types(read(spark, folder, "medication_admin_continuous"), K.MEDICATION_ADMIN_CONTINUOUS)
    return stats.category_summary(meds, "med_category", "med_dose")


def assessment_score_summary(spark, folder):
    pa = schema.conform_types(read(spark, folder, "patient_assessments"), K.PATIENT_ASSESSMENTS)
    return stats.category_summary(pa, "assessment_category", "numerical_value")


def describe_respiratory_numeric(spark, folder):
    return stats.describe_numeric(_respiratory(spark, folder), list(K.RESPIRATORY_MEASURES))


def describe_labs_all(spark, folder):
    return profile.describe_all(read(spark, folder, "labs"))


def unpivot_respiratory_measures(spark, folder):
    ids = ["hospitalization_id", "recorded_dttm", "device_category", "mode_category"]
    return reshape.unpivot_measures(_respiratory(spark, folder), ids, list(K.RESPIRATORY_SUMMARY_MEASURES))


def device_measure_summary(spark, folder):
    masked = _flag_as_number(mask_respiratory_outliers(spark, folder))
    return stats.group_measure_summary(masked, ["device_category"], list(K.RESPIRATORY_SUMMARY_MEASURES))


def device_mode_measure_summary(spark, folder):
    return stats.group_measure_summary(_flag_as_number(_respiratory(spark, folder)),
                                       ["device_category", "mode_category"], list(K.RESPIRATORY_SUMMARY_MEASURES))


# Histograms ---------------------------------------------------------------------------------

def vital_histograms(spark, folder):
    return histograms.category_histogram(mask_vital_outliers(spark, folder), "vital_category", "vital_value", 30)


def lab_histograms(spark, folder):
    return histograms.category_histogram(mask_lab_outliers(spark, folder), "lab_category", "lab_value_numeric", 30)


def ventilator_measure_histograms(spark, folder, device: str = "IMV", mode: str | None = None):
    return histograms.measure_histogram(mask_respiratory_outliers(spark, folder),
                                        list(K.VENTILATOR_HISTOGRAM_MEASURES), device, mode, 20)


# Text values ----------------------------------------------------------------------------

def lab_value_numeric_check(spark, folder):
    return text.non_numeric_check(read(spark, folder, "labs"), "lab_value", "lab_value_numeric")


def lab_value_extract_numeric(spark, folder):
    return text.extract_numeric(read(spark, folder, "labs"), "lab_value", "lab_value_numeric")


# Vocabulary -----------------------------------------------------------------------------

def _rule_keys(spark, folder, rule_set) -> list[str]:
    return _limits(spark, folder, rule_set).keys()


def category_similarity_scores(spark, folder):
    labels = vocabulary.observed_labels(read(spark, folder, "vitals"), "vital_category")
    return vocabulary.closest_category(spark, _rule_keys(spark, folder, "vitals"), labels)


def vital_category_coverage(spark, folder):
    return vocabulary.category_coverage(spark, read(spark, folder, "vitals"), "vital_category",
                                        _rule_keys(spark, folder, "vitals"))


def lab_category_coverage(spark, folder):
    return vocabulary.category_coverage(spark, read(spark, folder, "labs"), "lab_category",
                                        _rule_keys(spark, folder, "labs"))


def location_presence(spark, folder):
    return vocabulary.category_presence(read(spark, folder, "adt"), "location_category", list(K.EXPECTED_LOCATIONS))


# Stays ------------------------------------------------------------------------------------

def attach_patient_to_adt(spark, folder):
    adt = schema.conform_types(read(spark, folder, "adt"), K.ADT)
    hosp = read(spark, folder, "hospitalization")
    return intervals.attach_parent_key(adt, hosp)


def adt_overlapping_stays(spark, folder):
    return intervals.interval_overlaps(attach_patient_to_adt(spark, folder))


# Reports ----------------------------------------------------------------------------------

def _suite(spark, folder, table, write: bool = True):
    df = read(spark, folder, table)
    rules = _rules(spark, folder) if suites.SUITES[table].rule_set else None
    parent = read(spark, folder, "hospitalization") if table == "adt" else None
    out = run_dir(spark, f"{table}-report") if write else None
    rep = suites.run_suite(spark, table, df, rules=rules, parent=parent, out_dir=out)
    return suites.findings_table(rep)


def qc_patient_report(spark, folder):
    return _suite(spark, folder, "patient")


def qc_hospitalization_report(spark, folder):
    return _suite(spark, folder, "hospitalization")


def qc_medication_report(spark, folder):
    return _suite(spark, folder, "medication_admin_continuous")


def qc_microbiology_report(spark, folder):
    return _suite(spark, folder, "microbiology_culture")


def qc_assessments_report(spark, folder):
    return _suite(spark, folder, "patient_assessments")


def qc_position_report(spark, folder):
    return _suite(spark, folder, "patient_position")


def qc_vitals_report(spark, folder):
    return _suite(spark, folder, "vitals")


def qc_labs_report(spark, folder):
    return _suite(spark, folder, "labs")


def qc_respiratory_report(spark, folder):
    return _suite(spark, folder, "respiratory_support")


def qc_adt_report(spark, folder):
    return _suite(spark, folder, "adt")


def qc_encounter_disposition_report(spark, folder):
    return _suite(spark, folder, "encounter_demographic_disposition")


def qc_dataset_run(spark, folder, out_dir: str | None = None):
    """Findings of every table; a run that is given the folder of an earlier one goes on from there."""
    paths = tables.table_paths(folder, list(K.DATA_TABLES) + [K.RULES_TABLE])
    return dataset.run_dataset(spark, paths, out_dir or run_dir(spark, "dataset-report"))


def clean_dataset(spark, folder, out_dir: str | None = None):
    """Writes every table without repeats, unconvertible and implausible values, and counts what was done."""
    names = [*K.CONTRACTS, K.RULES_TABLE]
    return cleaning.clean_dataset(spark, {n: read(spark, folder, n) for n in names}, out_dir or run_dir(spark, "clean-dataset"))


def ordered_report_tables(spark, folder, out_dir: str | None = None):
    """Every table's missing values and label mappings, written with the most frequent first, and their positions."""
    out = out_dir or run_dir(spark, "ordered-report")
    parts = []
    for name, contract in K.DATA_TABLES.items():
        df = read(spark, folder, name)
        missing = profile.missingness(schema.conform_types(df, contract))
        nothing = F.lit(None).cast("string")
        parts.append(missing.select(F.lit(name).alias("table_name"), F.lit("missingness").alias("listing"), "column_name",
                                    nothing.alias("name"), nothing.alias("category"), F.col("missing_count").alias("n")))
        parts.append(profile.name_category_mapping(df).select(F.lit(name), F.lit("mappings"), "name_column", "name", "category", "counts"))
    listings = sinks.write_table(reduce(DataFrame.unionAll, parts), join_path(out, "listings.parquet"))

    def write(name: str) -> None:
        own = listings.where(F.col("table_name") == name)
        missing = own.where("listing = 'missingness'").select("column_name", F.col("n").alias("missing_count"))
        sinks.write_csv(missing.orderBy(F.desc("missing_count"), "column_name"), join_path(out, f"{name}_missingness"), single_file=True)
        columns = read(spark, folder, name).columns
        pairs = profile.name_category_pairs(columns)
        place = F.array_position(F.lit([n for n, _ in pairs]), F.col("column_name"))
        mappings = own.where("listing = 'mappings'").orderBy(place, F.desc("n"), "name", "category")
        mappings = mappings.select(F.col("column_name").alias("name_column"), F.replace("column_name", F.lit("_name"), F.lit("_category")).alias("category_column"),
                                   "name", "category", F.col("n").alias("counts"))
        sinks.write_csv(profile.mapping_union(mappings, pairs), join_path(out, f"{name}_mappings"))

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, K.DATA_TABLES))
    # All columns of a table's missing values form one group, the labels of each name column another.
    grouped = listings.withColumn("group", F.when(F.col("listing") == "mappings", F.col("column_name")).otherwise(""))
    return ranking.with_position(grouped, ["table_name", "listing", "group"], "n").drop("group")


def export_report_csv(spark, folder):
    """Writes the vitals report's result tables as CSV folders and counts what was written."""
    vitals = read(spark, folder, "vitals")
    conformed = schema.conform_types(vitals, K.VITALS)
    results = {
        "validation_results": spark.createDataFrame(schema.validation_rows(vitals.schema, K.VITALS),
                                                    schema.VALIDATION_SCHEMA),
        "missingness": profile.missingness(conformed),
        "mappings": profile.name_category_mapping(vitals),
        "category_summary_stats": stats.category_summary(conformed, "vital_category", "vital_value"),
    }
    written = sinks.write_report(results, run_dir(spark, "vitals-export"), "vitals",
                                 small={"validation_results", "missingness", "category_summary_stats"})
    return sinks.written_counts(spark, written)


# Integrity across tables -------------------------------------------------------------------

def referential_integrity_all(spark, folder):
    """Per foreign key: rows, rows with a key, and rows whose key has no parent row."""
    parts = []
    for (table, column), (parent, parent_col) in sorted(K.FOREIGN_KEYS.items()):
        counts = integrity.orphan_rows(read(spark, folder, table), column, read(spark, folder, parent), parent_col)
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                                   F.lit(parent).alias("parent_table"), "*"))
    return _union(parts)


def stay_timing_checks(spark, folder):
    """Per event table: events charted before their stay's admission or after its discharge.

    The hospitalization row counts stays whose discharge precedes their admission.
    """
    hosp = read(spark, folder, "hospitalization")
    windows = integrity.stay_windows(hosp)
    parts = []
    for table, time_col in sorted(K.EVENT_TIMES.items()):
        counts = integrity.events_outside_stay(read(spark, folder, table), time_col, windows)
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(time_col).alias("time_column"), "*"))
    own = integrity.end_before_start(hosp, "admission_dttm", "discharge_dttm")
    parts.append(own.select(
        F.lit("hospitalization").alias("table_name"), F.lit("discharge_dttm").alias("time_column"), "rows",
        F.col("rows").alias("matched_rows"), F.col("end_before_start").alias("before_admission"),
        F.lit(0).cast("bigint").alias("after_discharge"),
    ))
    return _union(parts)


def conflicting_patient_rows(spark, folder):
    """Patients recorded with more than one differing row."""
    return integrity.conflicting_versions(read(spark, folder, "patient"), "patient_id")


def time_order_checks(spark, folder):
    """Per pair of times within a row: rows whose later time precedes the earlier one."""
    parts = []
    for table, first, second in K.TIME_ORDER:
        counts = integrity.end_before_start(read(spark, folder, table), first, second)
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(first).alias("first_column"),
                                   F.lit(second).alias("second_column"), "rows",
                                   F.col("end_before_start").alias("out_of_order_rows")))
    return _union(parts)


def position_patient_mismatch(spark, folder):
    """Position rows whose patient id is missing or differs from their stay's patient."""
    return integrity.key_disagreements(read(spark, folder, "patient_position"), "hospitalization_id", "patient_id",
                                       read(spark, folder, "hospitalization"))


def stay_coverage_by_month(spark, folder):
    """Per admission month the share of stays that have any rows in each event table."""
    return integrity.coverage_by_month(read(spark, folder, "hospitalization"), {t: read(spark, folder, t) for t in sorted(K.EVENT_TIMES)})


def vital_quality_by_location(spark, folder):
    """Per hospital and location type the vitals rows, missing values and outliers charted there."""
    adt = schema.conform_types(read(spark, folder, "adt"), K.ADT)
    located = covering.latest_covering(_vitals(spark, folder), adt, "hospitalization_id", "recorded_dttm", "in_dttm", "out_dttm",
                                       ["hospital_id", "location_category"])
    limited = ranges.with_limits(located, _limits(spark, folder, "vitals"), "vital_category")
    return limited.groupBy(
        F.col("covering").isNotNull().alias("in_location"), F.col("covering.hospital_id").alias("hospital_id"),
        F.col("covering.location_category").alias("location_category"),
    ).agg(
        F.count("*").alias("readings"), F.count_if(F.col("vital_value").isNull()).alias("missing_values"),
        F.count_if(ranges.is_outlier("vital_value", "__lower", "__upper")).alias("outliers"),
    )


def measurement_drift_by_quarter(spark, folder):
    """Per vital sign and lab test how far its values moved from one quarter to the next."""
    def values(df: DataFrame, table: str, category: str, time: str, value: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(category).alias("category"), drift.quarter_start(time).alias("quarter"),
                         null_nan(F.col(value)).alias("value")).dropna()

    both = values(_vitals(spark, folder), "vitals", "vital_category", "recorded_dttm", "vital_value").unionAll(
        values(_labs_numeric(spark, folder), "labs", "lab_category", "lab_result_dttm", "lab_value_numeric"))
    return drift.drift_by_quarter(both, ["table_name", "category"]).select(
        "table_name", "category", "quarter", "previous_quarter", "n", "previous_n", "distance")


# Stays over time ---------------------------------------------------------------------------

HOURLY_VITALS = ["heart_rate", "sbp", "dbp", "map", "respiratory_rate", "spo2", "temp_c"]


def respiratory_device_periods(spark, folder):
    """The periods that each stay spent on each breathing device, from which ventilator days are counted."""
    rows = read(spark, folder, "respiratory_support").select("hospitalization_id", "recorded_dttm", F.lower("device_category").alias("device"))
    periods = timelines.state_periods(rows, "hospitalization_id", "recorded_dttm", "device")
    hours = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(timelines.HOUR_MICROS)
    return periods.select("hospitalization_id", F.col("state").alias("device"), F.col("start").alias("start_dttm"),
                          F.col("end").alias("end_dttm"), hours.alias("hours"), F.col("times").alias("charted_times"))


def standardize_medication_doses(spark, folder):
    """Continuous medication doses as an amount per minute, with the patient's latest weight where the unit needs it."""
    columns = ["hospitalization_id", "med_order_id", "admin_dttm", "med_category", "med_dose", "med_dose_unit"]
    given = read(spark, folder, "medication_admin_continuous").select(*columns)
    weights = read(spark, folder, "vitals").where(F.col("vital_category") == "weight_kg")
    weights = ranges.mask_outliers_long(weights, _limits(spark, folder, "vitals"), "vital_category", "vital_value")
    weights = weights.where("vital_value > 0").select("hospitalization_id", "recorded_dttm", F.col("vital_value").alias("weight_kg"))
    weighed = timelines.latest_before(given, weights, "hospitalization_id", "admin_dttm", "recorded_dttm", "weight_kg")
    return doses.standard_doses(weighed, "med_dose", "med_dose_unit", "weight_kg")


def hourly_stay_table(spark, folder, out_dir: str | None = None):
    """Every hour of each stay with its vital signs and breathing device, gaps filled from earlier hours; written to `out_dir`."""
    out = out_dir or run_dir(spark, "hourly-stays")
    vitals = ranges.mask_outliers_long(read(spark, folder, "vitals").distinct(), _limits(spark, folder, "vitals"), "vital_category", "vital_value")
    measured = hourly.hourly_measures(vitals, "hospitalization_id", "recorded_dttm", "vital_category", "vital_value", HOURLY_VITALS)
    work = sinks.WorkTables(spark, "measured-hours")
    measured = work.write(measured, "measured")
    table = hourly.hourly_table(measured, read(spark, folder, "respiratory_support"), "hospitalization_id", "recorded_dttm", "device_category")
    written = sinks.write_table(table, join_path(out, "hourly_stays.parquet"))
    work.drop("measured")
    return written


def hospital_episodes(spark, folder):
    """Each stay with the episode of linked stays that it belongs to; more than one patient in an episode is an error."""
    return episodes.episodes(read(spark, folder, "hospitalization"), "hospitalization_id", "hospitalization_joined_id", "patient_id",
                             "admission_dttm", "discharge_dttm")
