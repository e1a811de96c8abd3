"""Code translation between the legacy and the new code lists.

``recode`` is a lookup of listed values with a rule for everything else;
``decide`` is an ordered list of (condition, value) rules. Each mapping used
by a table job is stated here once, as data, next to what it means.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS = "pass"      # unlisted values keep their value
FAIL = "fail"      # unlisted values fail the job


def recode(value: Column, mapping: Mapping[Any, Any], other: Any = None,
           on_null: Any = None, cast: str | None = None) -> Column:
    """Translate ``value`` through ``mapping``.

    ``other`` is what unlisted values give: a constant, ``PASS`` (keep the
    value) or ``FAIL`` (raise). ``on_null`` is the result for NULL input.
    """
    expr = None
    for key, target in mapping.items():
        cond = value == F.lit(key)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    if other == PASS:
        fallback = value
    elif other == FAIL:
        fallback = F.raise_error(F.concat(F.lit("unlisted code: "), value.cast("string")))
    else:
        fallback = F.lit(other)
    result = fallback if expr is None else expr.otherwise(fallback)
    result = F.when(value.isNull(), F.lit(on_null)).otherwise(result)
    return result.cast(cast) if cast else result


def decide(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Ordered rules: the value of the first condition that holds."""
    expr = None
    for cond, target in rules:
        target_col = target if isinstance(target, Column) else F.lit(target)
        expr = F.when(cond, target_col) if expr is None else expr.when(cond, target_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


# Legacy code lists and their targets, as used by the table jobs.
# Building-site type: 1 becomes 4 (residential), 2 stays 2, others 0.
SITE_TYPE = {1: 4, 2: 2}
# Building-site state 0 (active) means not cancelled; 1 means cancelled.
SITE_CANCELLED = {0: 1, 1: 0}
# Public-works grade text and its grade number; anything else is grade 3.
SITE_GRADE = {"一类民生工程": 1, "二类民生工程": 2}
# Vehicle type ids on register cards: 16 is 0, 17 is 1; 3 marks unknown.
CARD_VEHICLE_TYPE = {16: 0, 17: 1}
UNKNOWN_VEHICLE_TYPE = 3
# Violation state, for the detail and the register targets.
VIOLATION_DETAIL_STATE = {1: 3, 2: 6, 4: 8}
VIOLATION_REGISTER_STATE = {4: 3, 7: 5}
# Violation source: app reports 0 and 3 are '0', platform alarms 2 are '1'.
VIOLATION_SOURCE_TYPE = {0: "0", 3: "0", 2: "1"}
# User status: a locked legacy user (state 1) is status 0, everyone else 1.
USER_STATUS = {1: 0}
# Energy flag of a vehicle: legacy 0 means new energy (1), 1 means not (0).
VEHICLE_NEW_ENERGY = {0: 1, 1: 0}
# Disposal type 3 (landfill) marks an involved card.
INVOLVED_DISPOSAL = {3: 1}
# Discharge permit state: 0 (valid) becomes 3, 1 (revoked) becomes 5; others fail.
DISCHARGE_STATE = {0: 3, 1: 5}
# Company transport permit state: 0 becomes 1, 1 becomes 5, others 0.
TRANSPORT_PERMIT_STATE = {0: 1, 1: 5}
# Vehicle transport card state: 0 becomes 1, 1 becomes 3, others and NULL 0.
TRANSPORT_CARD_STATE = {0: 1, 1: 3}
# Bulletin type codes 83..86 become 1..4; others -1.
BULLETIN_TYPE = {83: 1, 84: 2, 85: 3, 86: 4}
# Notice audience codes 81 and 82 become 1 and 2; others -1.
NOTICE_AUDIENCE = {81: 1, 82: 2}
# Disposal approval: the application state (when the permit is not revoked)
# and the approval state it becomes.
DISPOSAL_APPLICATION_STATE = {0: 0, 1: 0, 2: 10, 3: 11, 4: 7, 5: 6, 6: 8, 7: 9, 8: 4, 9: 3}
# Disposal-site state: 0 (enabled) is audited 1; 1 and every other state 2.
DISPOSAL_SITE_AUDIT = {0: 1, 1: 2}
