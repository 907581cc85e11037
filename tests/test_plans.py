"""Physical plans: no Python evaluation, pushed-down filters, bounded broadcasts."""

import pytest

from urbanpulse import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = sorted(jobs.JOBS)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plans(spark, data_root, name):
    text = plan(jobs.JOBS[name](spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_day_filter_reaches_the_scan(spark, data_root):
    text = plan(jobs.dock_operative_day_readings(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(ts), EqualTo(status,0)" in text
    assert "GreaterThanOrEqual(ts,2017-08-27T00:00)" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan(jobs.dock_station_count(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<name:string>" in text


def test_probe_side_is_broadcast(spark, data_root):
    for job in (jobs.dock_best_station, jobs.dock_readings_at_probes):
        text = plan(job(spark, f"{data_root}/sf0.001"))
        assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_run_starts_take_one_aggregate_and_no_station_window(spark, data_root):
    from urbanpulse.operators import chain_starts
    from urbanpulse.sources import tables

    readings = tables.dock_readings(spark, f"{data_root}/sf0.001")
    starts = chain_starts(readings.where("bikes_available = 0").select("name", "ts"), ["name"])
    text = starts._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text and "Join" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_whole_rows_are_shuffled_before_they_are_counted_in_small_partitions(spark, monkeypatch):
    from urbanpulse.operators import aggregates

    monkeypatch.setattr(aggregates, "GATHERED_ROWS", 10)
    rows = spark.range(95).selectExpr("id % 94 as a", "if(id % 94 < 50, null, id % 94) as b")
    copies = aggregates.row_copies(rows)
    text = plan(copies)
    assert text.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(a#" in text and ", 10), REPARTITION_BY_NUM" in text
    assert copies.where("copies = 2").count() == 1 and copies.count() == 94
