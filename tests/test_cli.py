import os
import shutil

from wardqc.__main__ import main
from wardqc.plans import dataset
from wardqc.sources import tables


def test_command_line_runs_a_folder(spark, odd, tmp_path, capsys):
    src = tmp_path / "in"
    src.mkdir()
    for t in ("vitals", "outlier_thresholds", "patient"):
        shutil.copy(os.path.join(odd, f"{t}.parquet"), src / f"{t}.parquet")
    (src / "notes.txt").write_text("not a table")
    assert [os.path.basename(p) for p in tables.list_table_files(spark, str(src))] == [
        "outlier_thresholds.parquet", "patient.parquet", "vitals.parquet"]
    out = tmp_path / "out"
    assert main([str(src), str(out)]) == 1  # the tables hold repeated rows
    assert dataset.path_exists(spark, str(out / "dataset_findings" / "_SUCCESS"))
    assert dataset.path_exists(spark, str(out / "vitals_missingness"))
    printed = capsys.readouterr().out
    assert "vitals" in printed and "skipped" in printed
