import os

import pytest
from pyspark.sql import functions as F

from wardqc import contracts as K
from wardqc.sources import sinks, tables
from wardqc.sources.text_tables import BinaryContentError, read_csv, read_fixed_width, read_rules_csv


def test_csv_null_tokens_and_inference_keep_contract_strings(spark, tmp_path):
    # Made-up vitals rows for the test.
    path = tmp_path / "vitals.csv"
    path.write_text(
        "hospitalization_id,recorded_dttm,vital_name,vital_category,vital_value,meas_site_name,flag,count\n"
        "007,2024-01-01 10:00:00,HR,heart_rate,72.5,NA,True,1\n"
        "008,2024-01-01 11:00:00,n/a,#N/A,,arm,false,2\n"
        "009,2024-01-01 12:00:00,SpO2,spo2,NaN,None,TRUE,3\n"
    )
    df = read_csv(spark, str(path), K.VITALS)
    types = dict(df.dtypes)
    assert types["hospitalization_id"] == "string" and types["recorded_dttm"] == "string"
    assert types["vital_value"] == "double" and types["flag"] == "boolean" and types["count"] == "bigint"
    rows = df.orderBy("hospitalization_id").collect()
    assert [r.hospitalization_id for r in rows] == ["007", "008", "009"]
    assert rows[1].vital_name is None and rows[1].vital_category is None and rows[1].vital_value is None
    assert rows[0].meas_site_name is None and rows[2].vital_value is None


def test_rule_csv_with_bom_crlf_and_padding(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_bytes("\ufefflab_category,lower_limit,upper_limit\r\nsodium,  90 , 210 \r\ntroponin_t, 0 ,\r\n".encode())
    rows = sorted(tuple(r) for r in read_rules_csv(spark, str(path)).collect())
    assert rows == [("sodium", 90.0, 210.0), ("troponin_t", 0.0, None)]


def test_fixed_width_keeps_rows_that_equal_the_header(spark, tmp_path):
    # Made-up rows: two files with a header, one without, and data rows with the header's text.
    folder = tmp_path / "t.fst"
    folder.mkdir()
    for name, lines in {"a": ["id  name", "1   x", "id  name", "id  name"], "b": ["id  name", "2   y"], "c": ["3   z", "id  name"]}.items():
        (folder / name).write_text("\r\n".join(lines) + "\r\n")
    rows = read_fixed_width(spark, str(folder)).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "x"), ("2", "y"), ("3", "z"), *[("id", "name")] * 3]


def test_fixed_width_spans_and_binary_refusal(spark, tmp_path):
    path = tmp_path / "vitals.fst"
    path.write_text("id    vital_category  vital_value\n"
                    "007   heart_rate      72.0\n"
                    "008   spo2                \n"
                    "009   temp_c          36.6\n")
    df = read_fixed_width(spark, str(path), contract=K.VITALS)
    assert df.columns == ["id", "vital_category", "vital_value"]
    assert sorted(tuple(r) for r in df.collect()) == [(7, "heart_rate", 72.0), (8, "spo2", None), (9, "temp_c", 36.6)]
    binary = tmp_path / "junk.fst"
    binary.write_bytes(b"\x00\x01\x02fst\x00\xff\xfe")
    with pytest.raises(BinaryContentError):
        read_fixed_width(spark, str(binary))


def test_load_tables_by_suffix_and_stem(spark, tmp_path, sf001):
    with pytest.raises(tables.UnsupportedFileType):
        tables.load_tables(spark, [os.path.join(sf001, "vitals.parquet"), str(tmp_path / "x.xlsx")])
    csv = tmp_path / "vitals.v2.csv"
    csv.write_text("hospitalization_id,vital_value\n1,2.0\n")
    loaded = tables.load_tables(spark, [os.path.join(sf001, "vitals.parquet"), str(csv)])
    assert list(loaded) == ["vitals"] and loaded["vitals"].count() == 1
    summary = tables.dataset_summary(loaded).collect()
    assert [tuple(r) for r in summary] == [("vitals", 1, 2)]


def test_report_folders_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    written = sinks.write_report({"missingness": df}, str(tmp_path), "vitals")
    written = sinks.write_report({"missingness": df}, str(tmp_path), "vitals")
    assert list(written) == ["vitals_missingness"]
    assert [tuple(r) for r in sinks.written_counts(spark, written).collect()] == [("vitals_missingness", 2)]


@pytest.mark.parametrize("units", [("ns", "us"), ("us", "ns"), ("us", "ms")])
def test_each_file_of_a_table_is_read_in_its_own_time_unit(spark, tmp_path, units):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up rows: one table whose files store the same time in different units.
    folder, time = tmp_path / "my vitals.parquet", dt.datetime(2024, 1, 1, 10, tzinfo=dt.UTC)
    folder.mkdir()
    for k, unit in enumerate(units):
        pq.write_table(pa.table({"k": [k], "t": pa.array([time], pa.timestamp(unit, "UTC"))}), folder / f"part-{k}.parquet")
    df = tables.read_parquet(spark, str(folder))
    assert dict(df.dtypes)["t"] == "timestamp"
    assert sorted(tuple(r) for r in df.select("k", F.unix_micros("t")).collect()) == [(k, int(time.timestamp()) * 10**6) for k in (0, 1)]


def test_nanosecond_parquet_is_read_as_micro_timestamps(spark, tmp_path):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up rows written the way pandas stores times: nanoseconds, UTC.
    times = pd.to_datetime(["2024-01-01 10:00:00.123456789", None], utc=True)
    table = pa.table({"id": ["a", "b"], "t": pa.array(times, type=pa.timestamp("ns", tz="UTC")), "n": [1, 2]})
    path = str(tmp_path / "ns.parquet")
    pq.write_table(table, path)
    assert tables.nanosecond_columns(spark, path) == ["t"]
    df = tables.read_parquet(spark, path)
    assert dict(df.dtypes)["t"] == "timestamp" and dict(df.dtypes)["n"] == "bigint"
    got = [r[0] for r in df.orderBy("id").selectExpr("unix_micros(t)").collect()]
    assert got == [1704103200123456, None]
