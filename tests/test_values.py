from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardqc.functions.values import convert, extract_first_number, is_plain_number, parse_double


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_text_to_double_rejects_suffixes_and_nan(spark):
    df = one_col(spark, ["1.5", "x", "98.6F", "NaN", " 2 ", None, "1d"], "s string")
    got = [r[0] for r in df.select(convert(F.col("s"), T.StringType(), "double")).collect()]
    assert got == [1.5, None, None, None, 2.0, None, None]


def test_text_to_boolean_parses_words_and_numbers(spark):
    df = one_col(spark, ["False", "0", "1.0", None, "TRUE ", "yes", "NaN", "-2"], "s string")
    got = [r[0] for r in df.select(convert(F.col("s"), T.StringType(), "boolean")).collect()]
    assert got == [False, False, True, None, True, None, None, True]


def test_text_to_long_truncates_toward_zero(spark):
    df = one_col(spark, ["65.0", "1.9", None, "-3.7", "90+", "unknown", " ", "67"], "s string")
    got = [r[0] for r in df.select(convert(F.col("s"), T.StringType(), "bigint")).collect()]
    assert got == [65, 1, None, -3, None, None, None, 67]


def test_text_to_timestamp_honours_zones_and_treats_zone_less_as_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2024-01-01 10:00:00-05:00", "junk", "2024-01-01 10:00:00", "2024-01-01"], "s string")
        got = [r[0] for r in df.select(F.unix_micros(convert(F.col("s"), T.StringType(), "timestamp"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = 1704067200 * 1_000_000  # 2024-01-01 00:00 UTC
    assert got == [base + 15 * 3600 * 1_000_000, None, base + 10 * 3600 * 1_000_000, base]


def test_date_to_timestamp_is_midnight_utc(spark):
    df = spark.sql("SELECT DATE'1900-01-01' AS d UNION ALL SELECT DATE'2024-02-29' UNION ALL SELECT NULL")
    got = [r[0] for r in df.select(F.unix_micros(convert(F.col("d"), T.DateType(), "timestamp"))).collect()]
    assert got == [-2208988800 * 1_000_000, 1709164800 * 1_000_000, None]


def test_plain_number_pattern(spark):
    vals = ["-3.2", ".5", "1e3", "+4", "5.", "<0.5", "1,200", "4 mg/dL", "nan", "", None, " 7 "]
    df = one_col(spark, vals, "s string")
    got = [r[0] for r in df.select(is_plain_number("s")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, None, True]
    parsed = [r[0] for r in df.select(parse_double("s")).collect()]
    assert parsed[:5] == [-3.2, 0.5, 1000.0, 4.0, 5.0]


def test_first_unsigned_decimal_ignores_sign_exponent_and_separators(spark):
    vals = ["<0.5", "-3.2", "1,200", ".5", "1e3", "10-20", "neg", None, "13.1 g/dL"]
    df = one_col(spark, vals, "s string")
    got = [r[0] for r in df.select(extract_first_number("s")).collect()]
    assert got == [0.5, 3.2, 1.0, 5.0, 1.0, 10.0, None, None, 13.1]
