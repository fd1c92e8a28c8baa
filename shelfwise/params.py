"""Report parameters: the period, the stock pool and the product range.

Every query of the package takes one :class:`ReportParams`. The period keeps
the time of day of its end: it covers ``period_days`` calendar dates but only
``period_days - 1`` times 24 hours, both ends included, so a move on the first
date before the start time belongs to the opening stock.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the report: one pool location, one customer destination,
# one delivery picking type, the half-open product id range [1, 9999999).
DEFAULT_PERIOD_DAYS = 7
DEFAULT_LOCATION_IDS = (5,)
DEFAULT_LABEL_LOCATION_ID = 5
DEFAULT_DEST_LOCATION_IDS = (8,)
DEFAULT_PICKING_TYPE_IDS = (3,)
DEFAULT_MIN_PRODUCT_ID = 1
DEFAULT_MAX_PRODUCT_ID = 9999999


def parse_moment(value: datetime | date | str) -> datetime:
    """A zoneless moment from a ``datetime``, a ``date`` (midnight) or ISO text."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("moments are zoneless wall-clock times; drop the time zone")
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    if isinstance(value, str):
        return parse_moment(datetime.fromisoformat(value.strip()))
    raise TypeError(f"not a moment: {value!r}")


def _as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value).strip()[:10])


def moment_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, folded by Catalyst and pushed to the scan."""
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def _id_tuple(name: str, ids) -> tuple[int, ...]:
    if isinstance(ids, (int, str)):
        raise ValueError(f"{name} must be a collection of ids, not {ids!r}")
    out = tuple(int(i) for i in ids)
    if not out:
        raise ValueError(f"{name} must not be empty")
    return out


@dataclass(frozen=True)
class ReportParams:
    """The named values shared by all report queries.

    ``location_ids`` is the pool: stock held in any of them counts as one
    stock. ``label_location_id`` is only echoed in the flagship's output.
    """

    end_date: datetime
    period_days: int = DEFAULT_PERIOD_DAYS
    location_ids: tuple[int, ...] = DEFAULT_LOCATION_IDS
    label_location_id: int = DEFAULT_LABEL_LOCATION_ID
    dest_location_ids: tuple[int, ...] = DEFAULT_DEST_LOCATION_IDS
    picking_type_ids: tuple[int, ...] = DEFAULT_PICKING_TYPE_IDS
    min_product_id: int = DEFAULT_MIN_PRODUCT_ID
    max_product_id: int = DEFAULT_MAX_PRODUCT_ID
    whole_days: bool = False

    @classmethod
    def for_days(cls, first_day: date, last_day: date, **kwargs) -> "ReportParams":
        """A period of whole dates: from ``first_day`` 00:00 to the end of ``last_day``."""
        first_day, last_day = _as_date(first_day), _as_date(last_day)
        if last_day < first_day:
            raise ValueError(f"last day {last_day} is before first day {first_day}")
        return cls(
            end_date=datetime.combine(last_day, time.max),
            period_days=(last_day - first_day).days + 1,
            whole_days=True,
            **kwargs,
        )

    def __post_init__(self):
        object.__setattr__(self, "end_date", parse_moment(self.end_date))
        if isinstance(self.period_days, bool) or int(self.period_days) != self.period_days:
            raise ValueError(f"period_days must be a whole number, got {self.period_days!r}")
        object.__setattr__(self, "period_days", int(self.period_days))
        if self.period_days < 1:
            raise ValueError(f"period_days must be at least 1, got {self.period_days}")
        for name in ("location_ids", "dest_location_ids", "picking_type_ids"):
            object.__setattr__(self, name, _id_tuple(name, getattr(self, name)))
        object.__setattr__(self, "label_location_id", int(self.label_location_id))
        object.__setattr__(self, "min_product_id", int(self.min_product_id))
        object.__setattr__(self, "max_product_id", int(self.max_product_id))
        if self.min_product_id >= self.max_product_id:
            raise ValueError(
                f"min_product_id ({self.min_product_id}) must be below "
                f"max_product_id ({self.max_product_id})"
            )

    # -- derived values -------------------------------------------------
    @property
    def start_date(self) -> datetime:
        start = self.end_date - timedelta(days=self.period_days - 1)
        return datetime.combine(start.date(), time()) if self.whole_days else start

    @property
    def first_day(self) -> date:
        return self.start_date.date()

    @property
    def last_day(self) -> date:
        return self.end_date.date()

    def start_lit(self) -> Column:
        return moment_lit(self.start_date)

    def end_lit(self) -> Column:
        return moment_lit(self.end_date)

    def replace(self, **changes) -> "ReportParams":
        return dataclasses.replace(self, **changes)

    def pools(self) -> "Pools":
        """The single pool of the report, labelled with ``label_location_id``."""
        return Pools(((self.label_location_id, self.location_ids),))


@dataclass(frozen=True)
class Pools:
    """Disjoint groups of locations, each counted as one stock.

    The report uses one pool; the per-location report makes every listed
    location its own pool, so one ledger scan serves all of them. A move
    between two pools is a departure from one and an arrival in the other.
    """

    groups: tuple[tuple[int, tuple[int, ...]], ...]

    def __post_init__(self):
        if not self.groups:
            raise ValueError("at least one pool is needed")
        seen: dict[int, int] = {}
        ids = set()
        normalised = []
        for pool_id, locations in self.groups:
            pool_id = int(pool_id)
            locations = _id_tuple(f"pool {pool_id}", locations)
            if pool_id in ids:
                raise ValueError(f"pool {pool_id} is listed twice")
            ids.add(pool_id)
            for loc in locations:
                if loc in seen and seen[loc] != pool_id:
                    raise ValueError(f"location {loc} belongs to pools {seen[loc]} and {pool_id}")
                seen[loc] = pool_id
            normalised.append((pool_id, locations))
        object.__setattr__(self, "groups", tuple(normalised))

    @classmethod
    def each_location(cls, location_ids) -> "Pools":
        ids = _id_tuple("location_ids", location_ids)
        if len(set(ids)) != len(ids):
            raise ValueError("location ids must be distinct")
        return cls(tuple((loc, (loc,)) for loc in ids))

    @property
    def all_locations(self) -> list[int]:
        return sorted({loc for _, locs in self.groups for loc in locs})

    def pool_of(self, location: Column) -> Column:
        """The pool id a location belongs to, NULL outside every pool."""
        # Pools of one location named after it need a single lookup, however many there are.
        own = [pool_id for pool_id, locations in self.groups if set(locations) == {pool_id}]
        expr = F.when(location.isin(own), location) if own else F
        for pool_id, locations in self.groups:
            if set(locations) != {pool_id}:
                expr = expr.when(location.isin(list(locations)), F.lit(pool_id))
        return expr.cast("bigint")

    def touches(self, source: Column, dest: Column) -> Column:
        """A move with either end in some pool; pushed down as two IN lists."""
        locs = self.all_locations
        return source.isin(locs) | dest.isin(locs)
