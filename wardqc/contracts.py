"""Declared table contracts for intensive-care exports.

A contract is an ordered list of (column, Spark type) pairs plus a list of
required column names.  "Required" means the column must exist; it may still
be all null.  Columns outside a contract are allowed and pass through every
operator untouched.

The declarations below are the data model of the project: column names and
types as a hospital export is expected to deliver them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Contract:
    """Declared columns (in order), the required list and name/category prefixes."""

    name: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    pair_prefixes: tuple[str, ...] = field(default=())

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def struct(self) -> T.StructType:
        """The declared columns as a Spark schema."""
        return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))


def _contract(name, ddl, required=None, pairs=()):
    cols = tuple(
        (part.split()[0], part.split()[1]) for part in (p.strip() for p in ddl.split(",")) if part
    )
    req = tuple(required) if required is not None else tuple(c for c, _ in cols)
    return Contract(name, cols, req, tuple(pairs))


# Declared columns and Spark types of each table, in contract order.
LABS = _contract(
    "labs",
    """hospitalization_id string, lab_order_dttm timestamp, lab_collect_dttm timestamp,
    lab_result_dttm timestamp, lab_order_name string, lab_order_category string,
    lab_name string, lab_category string, lab_value string, reference_unit string,
    lab_type_name string, lab_specimen_name string, lab_specimen_category string,
    lab_loinc_code string""",
    # The required list places lab_type_name after the specimen columns.
    required=[
        "hospitalization_id", "lab_order_dttm", "lab_collect_dttm", "lab_result_dttm",
        "lab_order_name", "lab_order_category", "lab_name", "lab_category", "lab_value",
        "reference_unit", "lab_specimen_name", "lab_specimen_category", "lab_type_name",
        "lab_loinc_code",
    ],
    pairs=("lab_order", "lab", "lab_specimen"),
)

VITALS = _contract(
    "vitals",
    """hospitalization_id string, recorded_dttm timestamp, vital_name string,
    vital_category string, vital_value double, meas_site_name string""",
    pairs=("vital",),
)

ENCOUNTER_DEMOGRAPHIC_DISPOSITION = _contract(
    "encounter_demographic_disposition",
    """encounter_id string, age_at_admission bigint, disposition_name string,
    disposition_category string""",
    pairs=("disposition",),
)

RESPIRATORY_SUPPORT = _contract(
    "respiratory_support",
    """hospitalization_id string, recorded_dttm timestamp, device_name string,
    device_category string, vent_brand_name string, mode_name string, mode_category string,
    tracheostomy boolean, lpm_set double, fio2_set double, tidal_volume_set double,
    resp_rate_set double, pressure_control_set double, pressure_support_set double,
    flow_rate_set double, peak_inspiratory_pressure_set double, inspiratory_time_set double,
    peep_set double, tidal_volume_obs double, resp_rate_obs double,
    plateau_pressure_obs double, peak_inspiratory_pressure_obs double, peep_obs double,
    minute_vent_obs double, mean_airway_pressure_obs double""",
    pairs=("device", "mode"),
)

MEDICATION_ADMIN_CONTINUOUS = _contract(
    "medication_admin_continuous",
    """hospitalization_id string, med_order_id string, admin_dttm timestamp, med_name string,
    med_category string, med_group string, med_route_name string, med_route_category string,
    med_dose double, med_dose_unit string, mar_action_name string,
    mar_action_category string""",
    pairs=("med", "med_route", "mar_action"),
)

ADT = _contract(
    "adt",
    """hospitalization_id string, hospital_id string, in_dttm timestamp, out_dttm timestamp,
    location_name string, location_category string""",
    # patient_id is required first but has no declared type.
    required=[
        "patient_id", "hospitalization_id", "hospital_id", "in_dttm", "out_dttm",
        "location_name", "location_category",
    ],
    pairs=("location",),
)

HOSPITALIZATION = _contract(
    "hospitalization",
    """patient_id string, hospitalization_id string, hospitalization_joined_id string,
    admission_dttm timestamp, discharge_dttm timestamp, age_at_admission bigint,
    admission_type_name string, admission_type_category string, discharge_name string,
    discharge_category string, zipcode_nine_digit string, zipcode_five_digit string,
    census_block_code string, census_block_group_code string, census_tract string,
    state_code string, county_code string""",
    pairs=("admission_type", "discharge"),
)

MICROBIOLOGY_CULTURE = _contract(
    "microbiology_culture",
    """hospitalization_id string, organism_id string, order_dttm timestamp,
    collect_dttm timestamp, result_dttm timestamp, fluid_name string, fluid_category string,
    component_name string, component_category string, organism_name string,
    organism_category string""",
    pairs=("fluid", "component", "organism"),
)

PATIENT = _contract(
    "patient",
    """patient_id string, race_name string, race_category string, ethnicity_name string,
    ethnicity_category string, sex_name string, sex_category string, birth_date timestamp,
    death_dttm timestamp, language_name string, language_category string""",
    pairs=("race", "ethnicity", "sex", "language"),
)

PATIENT_ASSESSMENTS = _contract(
    "patient_assessments",
    """hospitalization_id string, recorded_dttm timestamp, assessment_name string,
    assessment_category string, assessment_group string, numerical_value double,
    categorical_value string, text_value string""",
    pairs=("assessment",),
)

PATIENT_POSITION = _contract(
    "patient_position",
    """patient_id string, hospitalization_id string, recorded_dttm timestamp,
    position_name string, position_category string""",
    pairs=("position",),
)

# The ten data tables, by table name, in the order a data set is checked.
DATA_TABLES: dict[str, Contract] = {
    c.name: c
    for c in (
        ADT, HOSPITALIZATION, LABS, MEDICATION_ADMIN_CONTINUOUS, MICROBIOLOGY_CULTURE,
        PATIENT, PATIENT_ASSESSMENTS, PATIENT_POSITION, RESPIRATORY_SUPPORT, VITALS,
    )
}

CONTRACTS: dict[str, Contract] = {
    **DATA_TABLES,
    ENCOUNTER_DEMOGRAPHIC_DISPOSITION.name: ENCOUNTER_DEMOGRAPHIC_DISPOSITION,
}

RULES_TABLE = "outlier_thresholds"

# Standard ADT location categories that every site is expected to use.
EXPECTED_LOCATIONS = ("ER", "OR", "ICU", "Ward", "Other")

# The 17 numeric respiratory settings and observations, in contract order.
RESPIRATORY_MEASURES = tuple(c for c, t in RESPIRATORY_SUPPORT.columns if t == "double")

# Measures summarised per device: the 17 doubles plus the tracheostomy flag as 0/1.
RESPIRATORY_SUMMARY_MEASURES = ("tracheostomy",) + RESPIRATORY_MEASURES

# Measures drawn as ventilator histograms: the ruled ones, without the mean airway pressure.
VENTILATOR_HISTOGRAM_MEASURES = tuple(m for m in RESPIRATORY_MEASURES if m != "mean_airway_pressure_obs")

# The time at which each event table's row happened, for checks against its stay.
EVENT_TIMES = {
    "adt": "in_dttm",
    "labs": "lab_collect_dttm",
    "medication_admin_continuous": "admin_dttm",
    "microbiology_culture": "collect_dttm",
    "patient_assessments": "recorded_dttm",
    "patient_position": "recorded_dttm",
    "respiratory_support": "recorded_dttm",
    "vitals": "recorded_dttm",
}

# Foreign keys: (table, column) -> (parent table, parent column).
FOREIGN_KEYS = {
    ("adt", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
    ("hospitalization", "patient_id"): ("patient", "patient_id"),
    ("labs", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
    ("medication_admin_continuous", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
    ("microbiology_culture", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
    ("patient_assessments", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
    ("patient_position", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
    ("patient_position", "patient_id"): ("patient", "patient_id"),
    ("respiratory_support", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
    ("vitals", "hospitalization_id"): ("hospitalization", "hospitalization_id"),
}

# Pairs of times within one row where the second must not precede the first.
TIME_ORDER = (
    ("adt", "in_dttm", "out_dttm"),
    ("hospitalization", "admission_dttm", "discharge_dttm"),
    ("labs", "lab_order_dttm", "lab_collect_dttm"),
    ("labs", "lab_collect_dttm", "lab_result_dttm"),
    ("microbiology_culture", "order_dttm", "collect_dttm"),
    ("microbiology_culture", "collect_dttm", "result_dttm"),
)
