"""Run every table suite over a folder of table files and print the findings.

    python -m wardqc INPUT_FOLDER OUTPUT_FOLDER [--percent P] [--seed S] [--master URL]

Tables are named by file stem (`vitals.parquet` is the vitals table); CSV and
fixed-width (`.fst`) exports are read too.  Each table's result folders and
the combined `dataset_findings` are written under OUTPUT_FOLDER; rerunning
with the same OUTPUT_FOLDER skips tables that already finished.
"""

from __future__ import annotations

import argparse

from wardqc.plans import dataset
from wardqc.session import build_session
from wardqc.sources import tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wardqc", description=__doc__.splitlines()[0])
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--percent", type=float, default=None, help="seeded sample percent before all checks")
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    paths = tables.list_table_files(spark, args.input_folder)
    findings = dataset.run_dataset(spark, paths, args.output_folder, percent=args.percent, seed=args.seed)
    findings.orderBy("table_name", "seq").show(200, truncate=False)
    warned = findings.where("status IN ('warn', 'error')").count()
    return 1 if warned else 0


if __name__ == "__main__":
    raise SystemExit(main())
