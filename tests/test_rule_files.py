"""Rule files with quoted keys and open limits, and what their rules catch."""

import math
import os

from wardqc.plans import rule_files
from wardqc.sources.text_tables import read_rules_csv


def test_keys_and_limits_survive_a_rule_file(spark, tmp_path):
    text = '﻿lab_category,lower_limit,upper_limit\r\n"a, b", 1 ,2.5\r\n" outer ",,\r\n"say ""x""",-Infinity,inf\r\nplain,1e2,nan\r\n'
    (tmp_path / "rules.csv").write_bytes(text.encode())
    found = {r.category: (r.lower_limit, r.upper_limit) for r in read_rules_csv(spark, str(tmp_path / "rules.csv")).collect()}
    assert found == {"a, b": (1.0, 2.5), " outer ": (None, None), 'say "x"': (-math.inf, math.inf), "plain": (100.0, None)}


def test_report_from_one_file_for_each_table(spark, tmp_path):
    files = {
        "vitals": "vital_category,lower_limit,upper_limit\nsbp,0,300\nsbp,20,400\nheart_rate,,100\nspo2,0,100\n",
        "labs": 'lab_category,lower_limit,upper_limit\n"sodium, serum",100,\n',
        "respiratory_support": "variable_name,lower_limit,upper_limit\nfio2_set,0.21,1\nabsent_set,0,1\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    tables = {
        "vitals": spark.createDataFrame(
            [("heart_rate", v) for v in (80.0, 101.0, 101.0, None, math.nan)] + [("SBP", 10.0), ("spo22", 5.0)], "vital_category string, vital_value double"),
        "labs": spark.createDataFrame([("sodium, serum", "99"), ("sodium, serum", "140 mmol")], "lab_category string, lab_value string"),
        "respiratory_support": spark.createDataFrame([(0.5, "x"), (40.0, "y"), (None, "z")], "fio2_set double, device_category string"),
    }
    found = rule_files.rule_file_report(spark, tables, {n: os.path.join(tmp_path, f"{n}.csv") for n in files})
    assert sorted(map(tuple, found.collect())) == [
        ("labs", "sodium, serum", 100.0, None, "present", 2, 1),
        ("respiratory_support", "absent_set", 0.0, 1.0, "missing", 0, 0),
        ("respiratory_support", "fio2_set", 0.21, 1.0, "present", 2, 1),
        ("vitals", "heart_rate", None, 100.0, "present", 4 - 1, 2),
        ("vitals", "sbp", 20.0, 300.0, "present", 0, 0),
        ("vitals", "spo2", 0.0, 100.0, "similar", 0, 0),
    ]
