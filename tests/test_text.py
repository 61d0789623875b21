from wardqc.operators import text


def labs(spark, values):
    return spark.createDataFrame([(v,) for v in values], "lab_value string")


def test_null_counts_as_non_numeric(spark):
    r = text.non_numeric_check(labs(spark, ["1", None]), "lab_value", "lab_value_numeric").first()
    assert (r.rows, r.bad_values, r.any_non_numeric, r.has_numeric_column) == (2, 1, True, False)


def test_extraction_uses_first_unsigned_decimal_when_any_value_is_dirty(spark):
    vals = ["<0.5", "-3.2", "1,200", ".5", "1e3", "10-20", "neg", None]
    got = [r.lab_value_numeric for r in text.extract_numeric(labs(spark, vals), "lab_value", "lab_value_numeric").collect()]
    assert got == [0.5, 3.2, 1.0, 5.0, 1.0, 10.0, None, None]


def test_clean_values_are_cast_with_their_sign(spark):
    got = [r.lab_value_numeric for r in text.extract_numeric(labs(spark, ["-3.2", "4", None]), "lab_value",
                                                              "lab_value_numeric").collect()]
    assert got == [-3.2, 4.0, None]


def test_existing_numeric_column_is_kept(spark):
    df = spark.createDataFrame([("x", 7.0)], "lab_value string, lab_value_numeric double")
    assert text.extract_numeric(df, "lab_value", "lab_value_numeric").first().lab_value_numeric == 7.0
    assert text.non_numeric_check(df, "lab_value", "lab_value_numeric").first().has_numeric_column
