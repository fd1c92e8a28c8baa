"""Reference SQL for the queries, used to test them against DuckDB.

Each query that SQL can state has a ``<name>.sql`` file beside the module that
computes it. The files are DuckDB SQL over the input tables registered as
views under their own names, with ``${...}`` placeholders for the report
parameters and for the shared pieces below. :func:`reference_sql` fills them
in for a :class:`~shelfwise.params.ReportParams`, or for the defaults of
:mod:`shelfwise.jobs` (period ending at the latest completed move) when no
parameters are given.
"""

from __future__ import annotations

import re
from pathlib import Path

from shelfwise.params import ReportParams

# The period bounds as one row: e = end, s = start (same time of day).
PERIOD = """p AS (
    SELECT ${end} AS e, ${end} - INTERVAL ${days_before} DAY AS s
)"""

# Eligible products: active, not on demand, inside [lo, hi).
ELIGIBLE = """eligible AS (
    SELECT id AS product_id, product_tmpl_id, default_code AS internal_ref
    FROM product_product
    WHERE active = TRUE AND COALESCE(is_ondemand_product, FALSE) = FALSE
      AND id >= ${lo} AND id < ${hi}
)"""

# Display text of template names: en_US if non-empty, else the first key by
# byte length then bytes, '' for an empty object, other text unchanged.
NAMES = """tmpl AS (
    SELECT id, name,
           CASE WHEN json_valid(name) AND json_type(CASE WHEN json_valid(name) THEN name END) = 'OBJECT'
                THEN name END AS obj
    FROM product_template
), tmpl_first_key AS (
    SELECT id, k FROM (SELECT id, unnest(json_keys(obj)) AS k FROM tmpl WHERE obj IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY strlen(k), k) = 1
), names AS (
    SELECT tmpl.id AS template_id,
        CASE WHEN tmpl.obj IS NULL THEN tmpl.name
             WHEN length(json_extract_string(tmpl.obj, '$.en_US')) > 0
                  THEN json_extract_string(tmpl.obj, '$.en_US')
             WHEN tmpl_first_key.k IS NULL THEN ''
             ELSE json_extract_string(tmpl.obj, '$."' || tmpl_first_key.k || '"')
        END AS display_name
    FROM tmpl LEFT JOIN tmpl_first_key USING (id)
)"""

# Sale lines of the period with an eligible product.
SALE_LINES = """sale_lines AS (
    SELECT l.*
    FROM stock_move_line l, p
    WHERE l.state = 'done' AND l.date >= p.s AND l.date <= p.e
      AND l.location_id IN (${pool})
      AND l.location_dest_id IN (${dests}) AND l.location_dest_id NOT IN (${pool})
      AND l.picking_id IN (
          SELECT id FROM stock_picking
          WHERE picking_type_id IN (${types}) AND location_dest_id IN (${dests}))
      AND l.product_id IN (SELECT product_id FROM eligible)
)"""

FRAGMENTS = {"period": PERIOD, "eligible": ELIGIBLE, "names": NAMES, "sale_lines": SALE_LINES}

LATEST_MOVE = "(SELECT max(date) FROM stock_move_line WHERE state = 'done')"


def _ids(ids) -> str:
    return ", ".join(str(int(i)) for i in ids)


def sql_values(params: ReportParams | None = None, **extra) -> dict[str, str]:
    """Placeholder values for ``params``; without them, the jobs' defaults."""
    if params is None:
        from shelfwise.params import ReportParams as _P

        end = LATEST_MOVE
        params = _P(end_date="2000-01-01")
    else:
        end = f"TIMESTAMP '{params.end_date.isoformat(sep=' ', timespec='microseconds')}'"
    values = {
        "end": end,
        "days": str(params.period_days),
        "days_before": str(params.period_days - 1),
        "pool": _ids(params.location_ids),
        "label": str(params.label_location_id),
        "dests": _ids(params.dest_location_ids),
        "types": _ids(params.picking_type_ids),
        "lo": str(params.min_product_id),
        "hi": str(params.max_product_id),
    }
    values.update({k: str(v) for k, v in extra.items()})
    return values


_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def render(text: str, params: ReportParams | None = None, **extra) -> str:
    """Fill ``${name}`` placeholders: shared pieces first (recursively), then values.

    Any other ``$`` (as in JSON paths) is left alone.
    """
    values = sql_values(params, **extra)

    def fill(match):
        key = match.group(1)
        if key in FRAGMENTS:
            return _PLACEHOLDER.sub(fill, FRAGMENTS[key])
        if key in values:
            return values[key]
        raise KeyError(f"no value for placeholder ${{{key}}}")

    return _PLACEHOLDER.sub(fill, text)


def reference_sql(module_file: str, name: str, params: ReportParams | None = None, **extra) -> str:
    """The reference SQL ``<name>.sql`` stored beside ``module_file``, filled in."""
    path = Path(module_file).with_name(f"{name}.sql")
    return render(path.read_text(), params, **extra)
