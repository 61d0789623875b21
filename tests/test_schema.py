from wardqc import contracts as K
from wardqc.operators import schema


def test_validation_statuses_are_strict(spark):
    df = spark.createDataFrame([("1", 5, 1.0)], "hospitalization_id string, vital_value int, extra double")
    rows = {r.column_name: (r.actual, r.status) for r in schema.validate_schema(spark, df, K.VITALS).collect()}
    assert rows["hospitalization_id"] == ("string", "Match")
    assert rows["vital_value"] == ("int", "Mismatch")
    assert rows["recorded_dttm"] == ("Not Found", "Missing")
    assert "extra" not in rows


def test_required_columns_in_contract_order(spark):
    df = spark.createDataFrame([("1",)], "hospitalization_id string")
    rows = schema.required_columns(spark, df, K.ADT).collect()
    assert [(r.position, r.column_name, r.present) for r in rows][:2] == [(1, "patient_id", False),
                                                                          (2, "hospitalization_id", True)]
    labs = [r.column_name for r in schema.required_columns(spark, df, K.LABS).collect()]
    assert labs.index("lab_type_name") > labs.index("lab_specimen_category")


def test_conform_is_idempotent_and_keeps_text(spark):
    df = spark.createDataFrame([("00123", "67.9", "x"), ("00456", "90+", "y")],
                               "patient_id string, age_at_admission string, extra string")
    once = schema.conform_types(df, K.HOSPITALIZATION)
    twice = schema.conform_types(once, K.HOSPITALIZATION)
    assert [tuple(r) for r in once.collect()] == [("00123", 67, "x"), ("00456", None, "y")]
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in once.collect()]
    assert dict(once.dtypes)["age_at_admission"] == "bigint"
