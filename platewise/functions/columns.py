"""Rounding, ratios, exact means, time differences and order-status predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: ColumnLike) -> Column:
    """Round a double to 2 places as ``round(x * 100) / 100``.

    Scaling first rounds the binary value actually held (1.005 becomes 1.0),
    which is how SQL engines that round doubles arithmetically behave.
    """
    return F.round(_col(x).cast("double") * 100) / 100


def round3(x: ColumnLike) -> Column:
    """Round a double to 3 places, scaling first like :func:`round2`."""
    return F.round(_col(x).cast("double") * 1000) / 1000


def ratio(a: ColumnLike, b: ColumnLike) -> Column:
    """``a / b`` as a double, null when ``b`` is 0 or null."""
    return F.try_divide(_col(a).cast("double"), _col(b))


def pct(a: ColumnLike, b: ColumnLike) -> Column:
    """``100 × a / b`` rounded to 2 places, null when ``b`` is 0."""
    return round2(F.try_divide(F.lit(100.0) * _col(a).cast("double"), _col(b)))


def exact_mean(x: ColumnLike) -> Column:
    """Mean of a decimal or integer column: exact sum, then divided as a double.

    Summing exactly before converting makes the mean independent of the order
    in which partitions are combined.
    """
    c = _col(x)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def status(c: ColumnLike = "order_status") -> Column:
    """Order status, trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def delivered(c: ColumnLike = "order_status") -> Column:
    """True for a delivered order, false otherwise (a null status included)."""
    return F.coalesce(status(c) == "DELIVERED", F.lit(False))


def cancelled(c: ColumnLike = "order_status") -> Column:
    """True for a cancelled order, false otherwise (a null status included)."""
    return F.coalesce(status(c) == "CANCELLED", F.lit(False))


def is_late(
    actual: ColumnLike = "actual_delivery_timestamp",
    promised: ColumnLike = "promised_delivery_timestamp",
) -> Column:
    """Delivered after the promise; null when there is no delivery time."""
    return _col(actual) > _col(promised)


def minutes_crossed(start: ColumnLike, end: ColumnLike) -> Column:
    """Signed count of minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute first, so 10:00:59 → 10:01:01 is 1.
    """
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))
    )


def elapsed_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Fractional minutes elapsed from ``start`` to ``end``, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 60_000_000.0


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def midnight(d: ColumnLike) -> Column:
    """A date as a zoneless timestamp at 00:00."""
    return _col(d).cast("timestamp_ntz")


def demand_window(ts: ColumnLike = "order_timestamp") -> Column:
    """``PEAK`` for order hours 11–14 and 18–21 inclusive, else ``NON_PEAK``."""
    h = F.hour(_col(ts))
    return F.when(h.between(11, 14) | h.between(18, 21), "PEAK").otherwise("NON_PEAK")


def value_band(paid: ColumnLike = "total_paid") -> Column:
    """Order value band: below 20, up to 40, or above (a null amount is high)."""
    p = _col(paid)
    return (
        F.when(p < 20, "LOW_VALUE").when(p <= 40, "MEDIUM_VALUE").otherwise("HIGH_VALUE")
    )


# Minutes-late bands of a delivered order, in report order.
LATENESS_BANDS = ("ON_TIME", "LATE_1_10", "LATE_11_20", "LATE_OVER_20")


def lateness_band(
    promised: ColumnLike = "promised_delivery_timestamp",
    actual: ColumnLike = "actual_delivery_timestamp",
) -> Column:
    """Band of minute boundaries crossed from promise to delivery: on time (≤ 0),
    1–10, 11–20 or over 20 minutes late; null when either time is missing."""
    late = minutes_crossed(promised, actual)
    return (
        F.when(late <= 0, LATENESS_BANDS[0])
        .when(late <= 10, LATENESS_BANDS[1])
        .when(late <= 20, LATENESS_BANDS[2])
        .when(late.isNotNull(), LATENESS_BANDS[3])
    )


def lateness_band_order(band: ColumnLike = "lateness_band") -> Column:
    """Position of a lateness band in report order (null bands last)."""
    return F.array_position(F.array(*[F.lit(b) for b in LATENESS_BANDS]), _col(band))
