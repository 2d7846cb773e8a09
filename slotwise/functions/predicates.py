"""Row predicates over pick lines.

All are plain Column expressions, so Catalyst pushes the comparisons with
literals into the parquet scan.  SQL three-valued logic gives the rule its
NULL behaviour: a NULL status, control character or pick type makes the
comparison NULL and the line fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.params import (CANCELLED_STATUS, EXCLUDED_CONTROL_CHARS, EXCLUDED_PICK_TYPES,
                             VALID_PERIOD_FLAG, PickScope)


def _and(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, columns, F.lit(True))


def rule_failures() -> dict[str, Column]:
    """Each part of the valid-line rule as a non-NULL 'fails' flag."""
    c = F.col
    return {
        "status_99": F.coalesce(c("status_code") == CANCELLED_STATUS, F.lit(True)),
        "control_char": F.coalesce(c("control_char").isin(*EXCLUDED_CONTROL_CHARS), F.lit(True)),
        "excluded_pick_type": F.coalesce(c("pick_type").isin(*EXCLUDED_PICK_TYPES), F.lit(True)),
        "zero_units": c("zero_unit_flag").isNotNull(),
        "invalid_period": F.coalesce(c("valid_period") != VALID_PERIOD_FLAG, F.lit(True)),
    }


def valid_line() -> Column:
    """The valid-line rule shared by every pick query."""
    c = F.col
    return _and([
        c("status_code") != CANCELLED_STATUS,
        ~c("control_char").isin(*EXCLUDED_CONTROL_CHARS),
        ~c("pick_type").isin(*EXCLUDED_PICK_TYPES),
        c("zero_unit_flag").isNull(),
        c("valid_period") == VALID_PERIOD_FLAG,
    ])


def in_scope(scope: PickScope) -> Column:
    """Exact matches on year, business unit, period, site code, hub and pick type."""
    c = F.col
    parts: list[Column] = []
    if scope.years is not None:
        parts.append(c("fiscal_year").isin(*scope.years))
    if scope.business_unit is not None:
        parts.append(c("business_unit") == scope.business_unit)
    if scope.periods is not None:
        parts.append(c("fiscal_period").isin(*scope.periods))
    if scope.site_code is not None:
        parts.append(c("site_code") == scope.site_code)
    if scope.hub is not None:
        parts.append(c("hub") == scope.hub)
    if scope.pick_type is not None:
        parts.append(c("pick_type") == scope.pick_type)
    return _and(parts)


def valid_in_scope(scope: PickScope) -> Column:
    return valid_line() & in_scope(scope)


# The valid-line rule as SQL, for cross-checks.
VALID_LINE_SQL = """status_code <> '99' AND control_char NOT IN ('#', 'T')
  AND pick_type NOT IN ('DUMMY WRAP AND LABEL', 'RSI', 'DNR')
  AND zero_unit_flag IS NULL AND valid_period = 'Y'"""
