"""Column expressions shared by batch, stream and what-if operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.config import EARTH_RADIUS_MILES, KM_PER_MILE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup, dropoff) -> Column:
    """Minutes between two wall-clock times, each truncated to whole seconds.

    ``unix_timestamp`` of a ``timestamp_ntz`` reads the wall-clock value as
    is, so the result is the same in every session time zone. Null when an
    end is null; zero or negative when the times are equal or reversed.
    """
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / F.lit(60.0)


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator``, null when the divisor is zero or null."""
    return F.try_divide(_col(numerator), _col(denominator))


def ratio_or_zero(numerator, denominator) -> Column:
    """``numerator / denominator`` when the divisor is positive, else 0.0."""
    den = _col(denominator)
    return F.when(den > 0, _col(numerator) / den).otherwise(F.lit(0.0))


def per_km(value, miles) -> Column:
    """A value per kilometre of a distance given in miles."""
    return safe_ratio(value, _col(miles) * F.lit(KM_PER_MILE))


def miles_to_km(miles) -> Column:
    return _col(miles) * F.lit(KM_PER_MILE)


def percent(part, whole, digits: int = 2) -> Column:
    """``part / whole * 100`` rounded half away from zero; 0.0 for an empty whole."""
    whole_c = _col(whole)
    return F.when(whole_c > 0, F.round(_col(part) * F.lit(100.0) / whole_c, digits)).otherwise(
        F.lit(0.0)
    )


def floor_at(value, floor: float) -> Column:
    """Raise a value to ``floor`` when lower; a null value stays null.

    ``greatest`` alone would turn a null into the floor.
    """
    v = _col(value)
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(v, F.lit(floor)))


def pickup_hour(ts) -> Column:
    return F.hour(_col(ts))


def day_of_week(ts) -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(_col(ts))


def weekend_flag(day) -> Column:
    """1 on Sunday (1) and Saturday (7), else 0."""
    return _col(day).isin(1, 7).cast("int")


def year_month(ts) -> Column:
    """Wall-clock year and month as ``YYYY-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def event_time(ts) -> Column:
    """A ``timestamp`` instant for a wall-clock ``timestamp_ntz``, read as UTC.

    Watermarks and event-time windows need the ``timestamp`` type; reading the
    wall clock as UTC keeps 15-minute windows on wall-clock boundaries
    whatever the session time zone. Precision is whole seconds.
    """
    return F.timestamp_seconds(F.unix_timestamp(_col(ts)))


_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def wall_clock(instant) -> Column:
    """The inverse of :func:`event_time`: the UTC wall clock of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", F.unix_seconds(_col(instant)), F.expr(_NTZ_EPOCH))


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle miles between two points given in degrees.

    a = sin²(Δφ/2) + cos φ₁ cos φ₂ sin²(Δλ/2), capped at 1 against rounding;
    miles = R · 2 · atan2(√a, √(1 − a)). Null when any input is null.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_MILES) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def trimmed_lower(c) -> Column:
    """Text with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
