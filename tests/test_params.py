"""Parameter validation and derived period bounds."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.params import Pools, ReportParams


def test_period_keeps_the_time_of_day():
    p = ReportParams(end_date="2024-03-10 12:00:00")
    assert p.start_date == datetime(2024, 3, 4, 12, 0)
    assert (p.first_day, p.last_day) == (date(2024, 3, 4), date(2024, 3, 10))
    one = ReportParams(end_date="2024-03-10 12:00:00", period_days=1)
    assert one.start_date == one.end_date


def test_whole_days():
    p = ReportParams.for_days("2024-03-01", "2024-03-03")
    assert p.start_date == datetime(2024, 3, 1) and p.period_days == 3
    assert p.end_date == datetime(2024, 3, 3, 23, 59, 59, 999999)


@pytest.mark.parametrize("changes", [
    {"period_days": 0},
    {"period_days": 1.5},
    {"location_ids": ()},
    {"dest_location_ids": []},
    {"picking_type_ids": 3},
    {"min_product_id": 10, "max_product_id": 10},
])
def test_invalid_parameters_are_rejected(changes):
    with pytest.raises(ValueError):
        ReportParams(end_date="2024-03-10 12:00:00", **changes)


def test_zoned_end_is_rejected():
    from datetime import timezone

    with pytest.raises(ValueError):
        ReportParams(end_date=datetime(2024, 3, 10, tzinfo=timezone.utc))


def test_pools():
    pools = Pools.each_location([5, 6])
    assert pools.all_locations == [5, 6]
    with pytest.raises(ValueError):
        Pools.each_location([5, 5])


def test_many_single_location_pools_need_one_lookup(spark):
    pools = Pools.each_location(range(1, 2001))
    rows = spark.range(0, 2003).select("id", pools.pool_of(F.col("id")).alias("pool")).collect()
    assert all(r.pool == (r.id if 1 <= r.id <= 2000 else None) for r in rows)
    mixed = Pools(((5, (5,)), (7, (8, 9))))
    assert [r[0] for r in spark.range(5, 10).select(mixed.pool_of(F.col("id"))).collect()] == [5, None, None, 7, 7]
