"""Quality-control suites: one runner and a declaration per table.

Every suite runs the common steps in order: optional seeded sample; overview,
duplicates and preview on the data as read; schema validation and per-cell
type conformance; missingness on the conformed data; required columns; the
table's own steps; label mappings.  Results are DataFrames; findings are one
row per check with status `pass` or `warn` (or `skipped` when a step cannot
run), built from small one-row aggregates.

All counting checks share one aggregation pass.  Coverage, summaries, outliers
and histograms follow from how often each value occurs; those counts are taken
once and written to the shared working folder.  Only one-row aggregates and
small per-check tables reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc import contracts as K
from wardqc.contracts import Contract
from wardqc.functions.values import extract_first_number, is_missing, is_plain_number, null_nan, parse_double
from wardqc.operators import histograms, intervals, profile, ranges, schema, stats, text, vocabulary
from wardqc.session import run_dir
from wardqc.sources import sinks

FINDINGS_SCHEMA = (
    "table_name string, seq int, check_name string, status string, n bigint, summary string, recommendation string"
)
FINDING_COLUMNS = ["table_name", "seq", "check_name", "status", "n"]

# Advice attached to each check when it warns.
ADVICE = {
    "duplicates": "Review the repeated rows and remove them before analysis.",
    "types": "Convert the mismatched columns to their declared types.",
    "required_columns": "Supply the absent required columns.",
    "non_numeric": "Derive a numeric result column from the result text.",
    "categories": "Supply the missing categories or reconcile the similar labels with the standard ones.",
    "outliers": "Replace the values outside the plausible ranges with nulls.",
    "overlaps": "Revise the end times of the overlapping stays.",
    "missingness": "",
}


@dataclass
class SuiteSpec:
    """What a table's suite does beyond the common steps."""

    contract: Contract
    rule_set: str | None = None
    category: str | None = None
    value: str | None = None
    summary: tuple[str, str] | None = None
    bins: int = 30
    mappings_per_pair: bool = False
    stay_id: str = profile.HOSPITALIZATION_ID


SUITES: dict[str, SuiteSpec] = {
    "adt": SuiteSpec(K.ADT),
    "hospitalization": SuiteSpec(K.HOSPITALIZATION),
    "labs": SuiteSpec(
        K.LABS, rule_set="labs", category="lab_category", value="lab_value_numeric",
        summary=("lab_category", "lab_value_numeric"),
    ),
    "medication_admin_continuous": SuiteSpec(K.MEDICATION_ADMIN_CONTINUOUS, summary=("med_category", "med_dose")),
    "microbiology_culture": SuiteSpec(K.MICROBIOLOGY_CULTURE),
    "patient": SuiteSpec(K.PATIENT),
    "patient_assessments": SuiteSpec(K.PATIENT_ASSESSMENTS),
    "patient_position": SuiteSpec(K.PATIENT_POSITION),
    "respiratory_support": SuiteSpec(
        K.RESPIRATORY_SUPPORT, rule_set="respiratory_support", mappings_per_pair=True,
    ),
    "encounter_demographic_disposition": SuiteSpec(K.ENCOUNTER_DEMOGRAPHIC_DISPOSITION, stay_id="encounter_id"),
    "vitals": SuiteSpec(
        K.VITALS, rule_set="vitals", category="vital_category", value="vital_value",
        summary=("vital_category", "vital_value"),
    ),
}


@dataclass
class Report:
    """A suite's result tables and its findings."""

    table: str
    results: dict[str, DataFrame] = field(default_factory=dict)
    findings: DataFrame | None = None
    written: dict[str, str] = field(default_factory=dict)


def _findings_rows(table: str, checks: list[tuple[str, int | None, bool | None, str]]) -> list[tuple]:
    rows = []
    for seq, (check, n, warn, note) in enumerate(checks, start=1):
        if n is None:
            rows.append((table, seq, check, "skipped", None, note or f"{check} could not run", ""))
            continue
        flag = (n > 0) if warn is None else warn
        rows.append((table, seq, check, "warn" if flag else "pass", int(n), f"{check}: {n}",
                     ADVICE.get(check, "") if flag else ""))
    return rows


def _q(name: str):
    return F.col(f"`{name}`")


def _written(df: DataFrame) -> DataFrame:
    """The table as written to the shared working folder."""
    return sinks.write_table(df, run_dir(df.sparkSession, "value-counts"))


def run_suite(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    rules: DataFrame | None = None,
    parent: DataFrame | None = None,
    percent: float | None = None,
    seed: int = 0,
    out_dir: str | None = None,
) -> Report:
    """Runs `table`'s suite over `df` and returns its report.

    `rules` is the range-rule table, `parent` the hospitalization table (for
    ADT's patient ids).  With `out_dir`, every result is written as a CSV
    folder `<table>_<result>`.

    All per-column and per-check counts come from one fused aggregation pass
    over the conformed table (row count, missing values of every column,
    outliers, unparseable results, location counts); only that single row
    reaches the driver.  Duplicates, vocabulary coverage and each written
    result are their own jobs.
    """
    spec = SUITES[table]
    contract = spec.contract
    rep = Report(table)
    R = rep.results

    raw = profile.sample_percent(df, percent, seed)
    R["overview"] = profile.table_overview(raw.withColumnRenamed(spec.stay_id, profile.HOSPITALIZATION_ID))
    R["preview"] = profile.preview(raw)

    val_rows = schema.validation_rows(raw.schema, contract)
    R["validation_results"] = spark.createDataFrame(val_rows, schema.VALIDATION_SCHEMA)
    mismatches = sum(1 for r in val_rows if r[4] == "Mismatch")
    req_rows = schema.required_rows(raw.columns, contract)
    R["required_columns"] = spark.createDataFrame(req_rows, schema.REQUIRED_SCHEMA)
    absent = sum(1 for r in req_rows if not r[2])

    conformed = schema.conform_types(raw, contract)
    limits = ranges.rule_limits(rules, spec.rule_set) if spec.rule_set and rules is not None else None

    # One pass: rows, missing values per column, and the table's own counts.
    fields = conformed.schema.fields
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(_q(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    if table == "labs":
        has_numeric = "lab_value_numeric" in conformed.columns
        value = F.col("lab_value")
        aggs.append(F.count_if(value.isNull() | ~is_plain_number(value)).alias("bad_values"))
        aggs.append(F.count_if(value.isNotNull() & ~is_plain_number(value)).alias("dirty"))
        if limits is not None and not has_numeric:
            # Outliers under both numeric rules; the data decides which one applies.
            for label, expr in (("plain", parse_double(value)), ("extracted", extract_first_number(value))):
                aggs.append(F.count_if(ranges.is_outlier(expr, "__lower",
                                                         "__upper"))
                            .alias(f"out_{label}"))
        elif limits is not None:
            given = ranges.is_outlier(F.col("lab_value_numeric"), "__lower",
                                      "__upper")
            aggs.append(F.count_if(given).alias("out_given"))
    elif table == "vitals" and limits is not None:
        outside = ranges.is_outlier(F.col("vital_value"), "__lower",
                                    "__upper")
        aggs.append(F.count_if(outside).alias("outliers"))
    elif table == "respiratory_support" and limits is not None:
        ruled = ranges.wide_limits(limits, conformed.columns)
        cells = [F.count_if(ranges.is_outlier(c, F.lit(lo).cast("double"), F.lit(hi).cast("double")))
                 for c, (lo, hi) in ruled.items()]
        aggs.append((sum(cells[1:], cells[0]) if cells else F.lit(0)).cast("bigint").alias("outliers"))
    elif table == "adt" and "location_category" in conformed.columns:
        for i, loc in enumerate(K.EXPECTED_LOCATIONS):
            aggs.append(F.count_if(F.col("location_category") == loc).alias(f"loc{i}"))
    counted = conformed
    if limits is not None and table in ("labs", "vitals"):
        counted = ranges.with_limits(conformed, limits, spec.category)
    row = counted.agg(*aggs).first()

    total = row["rows"]
    miss_rows = [(f.name, int(row[f"m{i}"]), (100.0 * row[f"m{i}"] / total) if total else None)
                 for i, f in enumerate(fields)]
    miss_rows.sort(key=lambda r: -r[1])
    R["missingness"] = spark.createDataFrame(miss_rows, "column_name string, missing_count bigint, missing_pct double")
    missing_columns = sum(1 for r in miss_rows if r[1] > 0)

    dup = profile.duplicate_count(raw).first()["duplicate_rows"]
    checks: list[tuple[str, int | None, bool | None, str]] = [
        ("duplicates", dup, None, ""),
        ("types", mismatches, None, ""),
        ("required_columns", absent, None, ""),
    ]

    if table == "labs":
        R["summary_statistics"] = profile.describe_all(conformed)
        checks.append(("non_numeric", row["bad_values"], row["bad_values"] > 0 and not has_numeric, ""))
        if has_numeric:
            derived = conformed
            outliers = row["out_given"] if limits is not None else None
        elif row["dirty"]:
            derived = text.extract_numeric(conformed, "lab_value", "lab_value_numeric", plain_cast_when_clean=False)
            outliers = row["out_extracted"] if limits is not None else None
        else:
            derived = text.with_plain_numbers(conformed, "lab_value", "lab_value_numeric")
            outliers = row["out_plain"] if limits is not None else None
        _long_steps(spark, spec, derived, limits, R, checks, outliers)
    elif table == "vitals":
        _long_steps(spark, spec, conformed, limits, R, checks, row["outliers"] if limits is not None else None)
    elif table == "respiratory_support":
        described = [c for c in K.RESPIRATORY_MEASURES if c in conformed.columns]
        summed = [c for c in K.RESPIRATORY_SUMMARY_MEASURES if c in conformed.columns]
        counts = _written(stats.measure_counts(conformed, ["device_category", "mode_category"], sorted({*described, *summed})))
        R["summary_statistics"] = stats.measure_summary_from_counts(
            counts.where(F.col("attribute").isin(described)).withColumnRenamed("attribute", "column_name"), [], "column_name"
        )
        counts = counts.where(F.col("attribute").isin(summed))
        masked = ranges.mask_outliers_long(counts, limits, "attribute", "__v") if limits is not None else counts
        checks.append(("outliers", row["outliers"] if limits is not None else None, None, "no range rules"))
        R["device_category_histogram"] = profile.value_counts(conformed, "device_category")
        R["category_summary_stats"] = stats.measure_summary_from_counts(masked, ["device_category"])
        R["mode_summary_stats"] = stats.measure_summary_from_counts(counts, ["device_category", "mode_category"])
    elif table == "adt":
        if "location_category" in conformed.columns:
            pres = [(loc, row[f"loc{i}"] > 0, int(row[f"loc{i}"])) for i, loc in enumerate(K.EXPECTED_LOCATIONS)]
            R["location_presence"] = spark.createDataFrame(pres, vocabulary.PRESENCE_SCHEMA)
            checks.append(("categories", sum(1 for p in pres if not p[1]), None, ""))
        else:
            checks.append(("categories", None, None, "location_category is absent"))
        try:
            attached = intervals.attach_parent_key(
                conformed, schema.conform_types(parent, K.HOSPITALIZATION) if parent is not None else None
            )
            R["overlapping_admissions"] = intervals.interval_overlaps(attached)
            checks.append(("overlaps", -1, None, ""))
        except intervals.ParentKeyError as exc:
            checks.append(("overlaps", None, None, str(exc)))
    elif spec.summary:
        R["category_summary_stats"] = stats.category_summary(conformed, *spec.summary)

    checks.append(("missingness", missing_columns, None, ""))

    mapping = profile.name_category_mapping(conformed).orderBy(F.desc("counts"), "name", "category")
    pairs = profile.name_category_pairs(conformed.columns)
    if spec.mappings_per_pair:
        for n, c in pairs:
            R[f"{n.removesuffix('_name')}_mappings"] = mapping.where(
                (F.col("name_column") == n) & (F.col("category_column") == c)
            ).select(F.col("name").alias(n), F.col("category").alias(c), "counts")
    else:
        R["mappings"] = profile.mapping_union(mapping, pairs)

    if out_dir is not None:
        to_write = {k: v for k, v in R.items() if k not in ("preview",)}
        small = {"validation_results", "missingness", "required_columns", "overview", "summary_statistics",
                 "category_summary_stats", "device_category_histogram", "location_presence", "category_coverage"}
        rep.written = sinks.write_report(to_write, out_dir, table, small=small)

    # Overlaps are counted from the written result when there is one.
    for i, (check, n, warn, note) in enumerate(checks):
        if check == "overlaps" and n == -1:
            ov = R["overlapping_admissions"]
            if "adt_overlapping_admissions" in rep.written:
                ov = sinks.read_written_csv(spark, rep.written["adt_overlapping_admissions"])
            checks[i] = (check, ov.count(), warn, note)

    rep.findings = spark.createDataFrame(_findings_rows(table, checks), FINDINGS_SCHEMA)
    return rep


def _long_steps(spark, spec: SuiteSpec, df: DataFrame, limits, R: dict, checks: list, outliers) -> None:
    """Coverage, summary before masking, outliers and histograms after masking."""
    cat = spec.category
    counts = _written(stats.value_counts(df, [cat], null_nan(F.col(spec.value).cast("double"))))
    if limits is not None:
        cov = vocabulary.category_coverage(spark, counts, cat, limits.keys())
        cov_rows = cov.collect()
        R["category_coverage"] = spark.createDataFrame(cov_rows, vocabulary.COVERAGE_SCHEMA)
        checks.append(("categories", sum(1 for r in cov_rows if r["status"] != "present"), None, ""))
    else:
        checks.append(("categories", None, None, "no range rules"))
    summary = stats.summary_from_counts(counts.withColumnRenamed(cat, "category"), ["category"])
    R["category_summary_stats"] = stats.finish_category_summary(summary)
    if limits is not None:
        checks.append(("outliers", outliers, None, ""))
        R["outliers"] = ranges.outlier_summary_long(counts, limits, cat, "__v", rows="__c")
        masked = ranges.mask_outliers_long(counts, limits, cat, "__v")
    else:
        checks.append(("outliers", None, None, "no range rules"))
        masked = counts
    R["histogram_bins"] = histograms.category_histogram(masked, cat, "__v", spec.bins, rows="__c")


def findings_table(report: Report, full: bool = False) -> DataFrame:
    cols = FINDING_COLUMNS + (["summary", "recommendation"] if full else [])
    return report.findings.select(*cols)
