"""Tables that a run needs only for itself are gone afterwards; nothing else is removed."""

import glob
import os

from wardqc.operators.episodes import linked_groups
from wardqc.session import shared_dir
from wardqc.sources.sinks import WorkTables, write_table


def local(path):
    return path.removeprefix("file:")


def test_only_own_tables_are_dropped(spark):
    work = WorkTables(spark, "work-test")
    own = work.write(spark.range(3), "own")
    write_table(spark.range(2), os.path.join(work.folder, "foreign"))
    assert own.count() == 3
    work.drop("own", "foreign", "..")
    assert [n for n in os.listdir(local(work.folder)) if not n.startswith(".")] == ["foreign"]


def test_linked_groups_leave_their_result_only(spark):
    pattern = os.path.join(local(shared_dir(spark)), "linked-groups-*", "*")
    before = set(glob.glob(pattern))
    groups = linked_groups(spark.createDataFrame([(f"{i:02}", f"{i + 1:02}") for i in range(20)], "a string, b string"))
    assert groups.select("group").distinct().count() == 1 and groups.count() == 21
    assert len(set(glob.glob(pattern)) - before) == 1
