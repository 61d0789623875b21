"""Values carried forward, as-of joins and periods against plain loops, with ties, gaps and one busy stay."""

import datetime as dt
import random

from wardqc.operators import doses, hourly, timelines

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return START + dt.timedelta(hours=hours)


def made_up_rows(seed, n, values):
    """Most rows belong to one stay; times repeat and may be missing."""
    rng = random.Random(seed)
    return [(rng.choice("aaaab"), rng.choice([None] + [at(h / 2) for h in range(-40, 200)]), rng.choice(values)) for _ in range(n)]


def test_latest_before_equals_loop(spark):
    events = [(k, t, i) for i, (k, t, _) in enumerate(made_up_rows(1, 300, [0]))] + [("c", at(1), 300)]
    readings = made_up_rows(2, 60, [None, 1.0, 2.0, 3.0])
    got = timelines.latest_before(
        spark.createDataFrame(events, "stay string, given timestamp, n int"),
        spark.createDataFrame(readings, "stay string, read timestamp, weight double"), "stay", "given", "read", "weight")
    assert got.columns == ["stay", "given", "n", "weight"]

    def latest(stay, time):
        before = [(t, w) for k, t, w in readings if k == stay and time and t and w and t <= time]
        return max(before)[1] if before else None

    assert {r["n"]: r["weight"] for r in got.collect()} == {n: latest(k, t) for k, t, n in events}


def test_state_periods_equal_loop(spark):
    rows = made_up_rows(3, 260, [None, "mask", "tube", "tube"])
    got = timelines.state_periods(spark.createDataFrame(rows, "stay string, time timestamp, device string"), "stay", "time", "device")
    want = set()
    for stay in "ab":
        charted = {}
        for k, t, d in rows:
            if k == stay and t and d:
                charted[t] = min(d, charted.get(t, d))
        runs = []
        for t, d in sorted(charted.items()):
            if runs and runs[-1][0] == d:
                runs[-1][1].append(t)
            else:
                runs.append((d, [t]))
        ends = [times[0] for _, times in runs[1:]] + [runs[-1][1][-1]]
        want |= {(stay, d, times[0].timestamp(), end.timestamp(), len(times)) for (d, times), end in zip(runs, ends)}
    assert {(r["stay"], r["state"], r["start"].timestamp(), r["end"].timestamp(), r["times"]) for r in got.collect()} == want


def test_periods_and_values_of_empty_tables(spark):
    none = spark.createDataFrame([], "stay string, time timestamp, device string")
    assert timelines.state_periods(none, "stay", "time", "device").isEmpty()
    assert timelines.carry_forward(none, "stay", "time", ["device"]).isEmpty()


def test_no_window_holds_a_whole_stay_of_events(spark):
    rows = spark.createDataFrame([("a", at(0), 1.0)], "stay string, time timestamp, x double")
    plan = timelines.carry_forward(rows, "stay", "time", ["x"])._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2 and sum("__today_x" in w and "__day" in w for w in windows) == 1


def test_hours_are_filled_from_earlier_ones_only(spark):
    vitals = spark.createDataFrame(
        [("a", at(0.2), "sbp", 100.0), ("a", at(0.7), "sbp", 110.0), ("a", at(30), "SBP", 1.0), ("a", at(30.5), "map", None)],
        "stay string, time timestamp, category string, value double")
    devices = spark.createDataFrame([("a", at(-50), "mask"), ("a", at(29.9), "tube"), ("a", at(29.9), "mask"), ("z", at(0), "tube")],
                                    "stay string, time timestamp, device string")
    measured = hourly.hourly_measures(vitals, "stay", "time", "category", "value", ["sbp", "map"])
    rows = hourly.hourly_table(measured, devices, "stay", "time", "device").orderBy("hour").collect()
    assert [r["hour"].timestamp() for r in rows] == [at(h).timestamp() for h in range(31)]
    assert [r["readings"] for r in rows] == [2] + [0] * 29 + [2]
    assert {(r["sbp"], r["map"], r["device"]) for r in rows} == {(105.0, None, "mask")}


def test_doses_reach_one_unit(spark):
    given = [(6.0, "mg/hr", None), (6.0, " MG / hr", None), (2.0, "mcg/kg/min", 70.0), (2.0, "mcg/kg/min", None), (60.0, "units/hr", 70.0),
             (5.0, "mL/hr", 70.0), (5.0, None, 70.0), (float("nan"), "mg/hr", None), (-1.0, "mcg/min", None)]
    rows = doses.standard_doses(spark.createDataFrame(given, "dose double, unit string, kg double"), "dose", "unit", "kg").collect()
    assert [(r["standard_dose"], r["standard_unit"]) for r in rows] == [
        (100.0, "mcg/min"), (100.0, "mcg/min"), (140.0, "mcg/min"), (None, "mcg/min"), (1.0, "units/min"),
        (None, None), (None, None), (None, "mcg/min"), (-1.0, "mcg/min")]
