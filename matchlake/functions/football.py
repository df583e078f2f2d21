"""Column expressions of the football domain.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed position letters and the names the trusted tables use for them.
POSITION_NAMES = {"G": "Goalkeeper", "D": "Defender", "M": "Midfielder", "F": "Forward"}

# Match periods in clock order; a shot's period_order is its 1-based index here.
PERIOD_LABELS = [
    "0-10", "11-20", "21-30", "31-40", "41-45", "45+",
    "46-55", "56-65", "66-75", "76-85", "86-90", "90+",
]
# Upper minute bound of each regular-time period (no added time), with its order.
_REGULAR_PERIOD_BOUNDS = [
    (10, 1), (20, 2), (30, 3), (40, 4), (45, 5),
    (55, 7), (65, 8), (75, 9), (85, 10), (90, 11),
]

YARD_IN_METRES = 0.9144


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_position(c: Column | str) -> Column:
    """G, D, M, F (exact, case-sensitive) to their names; other values pass."""
    c = _col(c)
    out = None
    for code, name in POSITION_NAMES.items():
        out = (F.when(c == code, F.lit(name)) if out is None
               else out.when(c == code, F.lit(name)))
    return out.otherwise(c)


def team_for_side(side: Column | str, home: Column | str, away: Column | str) -> Column:
    """The home or away team name by exact side text; any other side gives NULL."""
    side = _col(side)
    return F.when(side == "home", _col(home)).when(side == "away", _col(away))


def tournament_base_name(c: Column | str) -> Column:
    """Text before the first comma, or all of it when there is none."""
    return F.substring_index(_col(c), ",", 1)


def birth_date_from_epoch(epoch_s: Column | str) -> Column:
    """UTC calendar date of a time in epoch seconds (negative is before 1970)."""
    days = F.floor(_col(epoch_s) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def age_in_years(birth: Column | str, as_of: Column | str) -> Column:
    """Whole years from a birth date to ``as_of``.

    Year difference, less one while the birthday (month, day) is still to come,
    so a 29 February birth ages on 1 March in common years.
    """
    birth, as_of = _col(birth), _col(as_of)
    before = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return (F.year(as_of) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL (never raises)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


EXACT = "decimal(38,12)"


def round2(c: Column | str) -> Column:
    """Two decimals of a double, halves to even on value x 100; no negative zero."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def round2_exact(c: Column | str) -> Column:
    """Two decimals, halves to even, of an exact decimal; returned as a double."""
    return F.bround(_col(c), 2).cast("double") + F.lit(0.0)


def exact(c: Column | str) -> Column:
    """A double as the exact decimal it was written as; whole parts may have 26 digits.

    Feed values are decimal text such as 0.4171; summing them as decimals is
    exact, so totals do not depend on partitioning or summation order and a
    total that lands on a rounding half rounds the same way every run.
    """
    return _col(c).try_cast(EXACT)


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as an exact decimal (12 places); NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast(EXACT), _col(den).cast("decimal(20,0)"))


def exact_sum_or_zero(c: Column | str) -> Column:
    """Exact decimal sum skipping NULLs; 0 when there are no values."""
    return F.coalesce(F.sum(exact(c)), F.lit(0).cast(EXACT))


def sum_or_zero(c: Column | str) -> Column:
    """Sum skipping NULLs that gives 0.0, not NULL, for no values (summed exactly)."""
    return exact_sum_or_zero(c).cast("double")


def is_goal(shot_type: Column | str = "shot_type") -> Column:
    """The shot's outcome is a goal (NULL outcome is not)."""
    return F.coalesce(_col(shot_type) == "goal", F.lit(False))


def not_own_goal(result: Column | str = "result") -> Column:
    """True unless the goal kind is exactly 'own'; a NULL kind counts as not own."""
    return ~_col(result).eqNullSafe("own")


def period_order(minute: Column | str, added: Column | str) -> Column:
    """1..12 index of the match period of (minute, added time), else NULL.

    With no added time the first regular bound at or above the minute decides
    (negative minutes fall in 0-10); added time at 45 or 90 gives 45+ or 90+.
    Extra time, NULL minutes and added time elsewhere have no period.
    """
    m, a = _col(minute), _col(added)
    regular = None
    for bound, order in _REGULAR_PERIOD_BOUNDS:
        regular = (F.when(m <= bound, F.lit(order)) if regular is None
                   else regular.when(m <= bound, F.lit(order)))
    stoppage = F.when(m == 45, F.lit(6)).when(m == 90, F.lit(12))
    return F.when(a == 0, regular).when(a > 0, stoppage).cast("int")


def period_label(order: Column | str) -> Column:
    """Label of a period_order value."""
    labels = F.array(*[F.lit(x) for x in PERIOD_LABELS])
    return F.when(_col(order).isNotNull(), F.element_at(labels, _col(order)))


def pitch_x(coord_x: Column | str) -> Column:
    """Depth mirrored to the attacking direction: 100 - x."""
    return F.lit(100.0) - _col(coord_x)


def depth_in_meters(coord_x: Column | str, yards_per_unit: float = 1.2) -> Column:
    """Depth from the goal line in metres: x x yards_per_unit x 0.9144, in that order."""
    return _col(coord_x) * F.lit(float(yards_per_unit)) * F.lit(YARD_IN_METRES)
