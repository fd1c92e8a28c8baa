"""Report runs, exports and the backfill: round trips, failures and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from shelfwise import operators as ops
from shelfwise.plans import backfill
from shelfwise.plans.report import REPORT_RESULTS, export_frame, export_result, report_parameters, run_report
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    return golden.build_tables(spark)


def test_report_run_writes_every_result(spark, tables, scratch):
    manifest = run_report(spark, tables, golden.PARAMS, scratch, "2024-03-10 13:00:00").collect()
    assert [r.name for r in manifest] == list(REPORT_RESULTS)
    assert all(r.status == "OK" for r in manifest)
    counts = {r.name: r.row_count for r in manifest}
    assert counts == {"sales_data": 7, "stock_data": 7, "calendar": 7, "daily_moves": 14,
                      "opening_stock": 6, "active_days": 12, "adu_dii": 11}
    stored = spark.read.parquet(os.path.join(scratch, "adu_dii"))
    assert stored.count() == 11 and stored.columns == ops.adu_dii(tables, golden.PARAMS).columns
    params = {r.parameter: r.value for r in spark.read.parquet(os.path.join(scratch, "report_parameters")).collect()}
    assert params["period_days"] == "7" and params["start_date"] == "2024-03-04"


def test_report_run_records_a_failure_and_goes_on(spark, tables, scratch):
    manifest = run_report(spark, tables, golden.PARAMS, scratch, "2024-03-10 13:00:00",
                          results=("sales_data", "no_such_result", "calendar")).collect()
    assert [(r.name, r.status == "OK") for r in manifest] == [
        ("sales_data", True), ("no_such_result", False), ("calendar", True)]
    failed = manifest[1]
    assert failed.row_count == 0 and failed.status.startswith("ERROR: ")


def test_report_run_keeps_the_other_stages_when_one_fails(spark, tables, scratch, monkeypatch):
    from shelfwise.plans import report

    def fail(*args, **kwargs):
        raise OSError("stage folder not writable")

    monkeypatch.setattr(report, "pool_sales", fail)
    with pytest.warns(UserWarning, match="stage sales was not stored"):
        manifest = run_report(spark, tables, golden.PARAMS, scratch, "2024-03-10 13:00:00").collect()
    assert sorted(os.listdir(os.path.join(scratch, "_stages"))) == ["flows", "labels", "stock"]
    assert all(r.status == "OK" for r in manifest)
    assert {r.name: r.row_count for r in manifest}["adu_dii"] == 11


def test_report_run_validates_parameters_first(spark, tables, scratch):
    with pytest.raises(ValueError):
        run_report(spark, tables, {"end_date": "2024-03-10 12:00:00", "period_days": 0}, scratch, "2024-03-10")
    assert not os.listdir(scratch)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_results_from_stored_stages_match_direct_ones(spark, data_dir, scratch, folder):
    from shelfwise.params import ReportParams
    from shelfwise.plans.report import report_results, store_shared_stages
    from shelfwise.sources import read_tables

    t = read_tables(spark, os.path.join(data_dir, folder))
    p = ReportParams(end_date="2024-06-30 12:00:00", period_days=30)
    stages = store_shared_stages(t, p, os.path.join(scratch, "_stages"))
    assert sorted(stages) == ["flows", "labels", "sales", "stock"]
    staged = report_results(spark, t, p, stages)
    direct = report_results(spark, t, p)
    for name in REPORT_RESULTS:
        got, want = staged[name](), direct[name]()
        assert got.columns == want.columns, name
        assert got.collect() == want.collect(), name
    # Built from the stored stages, the flagship reads none of the input tables.
    plan = staged["adu_dii"]()._jdf.queryExecution().optimizedPlan().toString()
    assert "qty_done" not in plan and "reserved_quantity" not in plan and "is_ondemand_product" not in plan


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_round_trip(spark, tables, scratch, fmt):
    result = ops.adu_dii(tables, golden.PARAMS)
    back = export_result(result, os.path.join(scratch, "adu_dii"), fmt)
    assert back.columns == [c.upper() for c in result.columns]
    assert sorted(back.collect()) == sorted(export_frame(result).collect())


def test_export_resolves_translation_cells(spark):
    # Invented rows: one cell holds a translation object, one plain text.
    df = spark.createDataFrame([(1, '{"fr_FR":"Vis","en_US":"Screw"}'), (2, "Nut")], "id bigint, label string")
    assert sorted(export_frame(df).collect()) == [(1, "Screw"), (2, "Nut")]


def test_report_parameters(spark):
    rows = {r.parameter: r.value for r in report_parameters(spark, golden.PARAMS, "2024-03-10 13:00:00").collect()}
    assert rows["location_ids"] == "5" and rows["end_date"] == "2024-03-10"
    assert rows["generated_at"] == "2024-03-10 13:00:00"


def test_backfill_slices_resume_and_replace(spark, tables, scratch):
    first, last, at = date(2024, 3, 8), date(2024, 3, 10), time(12, 0)
    result = backfill.adu_dii_backfill(tables, golden.PARAMS, first, last, at, scratch)
    ends = backfill.end_times(first, last, at)
    for end in ends:
        want = ops.adu_dii(tables, golden.PARAMS.replace(end_date=end)).collect()
        got = result.where(F.col("end_date") == F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")).drop("end_date")
        assert sorted(got.collect()) == sorted(want)

    all_rows = sorted(result.collect())
    markers = {e: os.path.getmtime(backfill._marker(scratch, golden.PARAMS, e)) for e in ends}
    again = backfill.adu_dii_backfill(tables, golden.PARAMS, first, last, at, scratch)
    assert sorted(again.collect()) == all_rows
    assert all(os.path.getmtime(backfill._marker(scratch, golden.PARAMS, e)) == m
               for e, m in markers.items())

    backfill.write_slice(tables, golden.PARAMS, ends[0], scratch)
    assert os.path.getmtime(backfill._marker(scratch, golden.PARAMS, ends[0])) >= markers[ends[0]]
    assert sorted(backfill.adu_dii_backfill(tables, golden.PARAMS, first, last, at, scratch).collect()) == all_rows


def test_backfill_batches_match_single_slices(spark, tables, scratch):
    first, last, at = date(2024, 3, 5), date(2024, 3, 10), time(12, 0)
    batched = backfill.adu_dii_backfill(tables, golden.PARAMS, first, last, at, os.path.join(scratch, "a"),
                                        batch_size=4)
    single = backfill.adu_dii_backfill(tables, golden.PARAMS, first, last, at, os.path.join(scratch, "b"),
                                       batch_size=1)
    assert sorted(batched.collect()) == sorted(single.collect())
    assert batched.count() > 0


def test_backfill_skips_only_committed_slices(spark, tables, scratch):
    first, last, at = date(2024, 3, 9), date(2024, 3, 10), time(12, 0)
    end = datetime.combine(first, at)
    # A slice whose job died before committing: a folder without the marker.
    os.makedirs(backfill.slice_path(scratch, end))
    result = backfill.adu_dii_backfill(tables, golden.PARAMS, first, last, at, scratch)
    assert result.where(F.col("end_date") == F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")).count() > 0
