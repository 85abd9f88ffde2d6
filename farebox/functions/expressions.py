"""Column expressions for trip records.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing calls back into Python.
Timestamps in trip tables are zoneless (``TIMESTAMP_NTZ``), so the helpers
avoid any conversion through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null part inside a surrogate key (the convention of
# the dbt-utils ``generate_surrogate_key`` macro).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Payment type codes and their descriptions; any other value is "EMPTY".
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c, as_type: str = "int") -> Column:
    """Integer value of text or a number, or null when it is not a whole number.

    ``'266'`` gives 266, ``'3.0'`` gives 3, ``''``, ``'x'`` and ``'2.5'`` give
    null.  The plain integer parse is tried first; the decimal parse only runs
    for values that fail it.
    """
    col = _col(c)
    as_text = col.cast("string")
    fast = as_text.try_cast(as_type)
    dec = as_text.try_cast("decimal(38,9)")
    slow = F.when(dec == F.floor(dec), dec.try_cast(as_type))
    return F.coalesce(fast, slow)


def json_int(c) -> Column:
    """Integer field of a JSON message: ``3``, ``"3"``, ``3.0``, ``"3.0"`` give 3.

    Empty text, ``"NaN"``, fractions and absent keys give null.
    """
    return whole_number(c, "int")


def json_double(c) -> Column:
    """Double field of a JSON message: a number or numeric text, else null.

    Numeric text is decimal, with or without an exponent; ``"NaN"``, ``"5d"``,
    ``"0x1p3"`` and values beyond the range of a double give null.
    """
    text = F.trim(_col(c).cast("string"))
    x = F.when(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.when(F.abs(x) != F.lit(float("inf")), x)


def seconds_text(c) -> Column:
    """A zoneless timestamp as ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped.

    Uses the cast to string, which for ``TIMESTAMP_NTZ`` does not depend on the
    session time zone.
    """
    return F.substring(_col(c).cast("string"), 1, 19)


def surrogate_key(*cols, sep: str = "-") -> Column:
    """Hex MD5 of the parts joined by ``sep``, a null part as a sentinel text.

    Timestamp parts are rendered as ``yyyy-MM-dd HH:mm:ss``.
    """
    parts = []
    for c in cols:
        col = _col(c)
        parts.append(F.coalesce(col.cast("string"), F.lit(SURROGATE_NULL)))
    return F.md5(F.concat_ws(sep, *parts))


def _fingerprint_text(cols, sep: str) -> Column:
    # concat_ws skips nulls, so a null part contributes empty text.
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def fingerprint_hex(*cols, sep: str = "") -> Column:
    """32-character lower-case hex MD5 of the columns' text, nulls as ''.

    With the default empty separator, ``1,23`` and ``12,3`` collide, as in the
    monthly loads this reproduces; pass ``sep`` to avoid that.
    """
    return F.md5(_fingerprint_text(cols, sep))


def fingerprint_binary(*cols, sep: str = "") -> Column:
    """16-byte binary MD5 of the columns' text, nulls as ''."""
    return F.unhex(F.md5(_fingerprint_text(cols, sep)))


def payment_description(c, parsed: bool = False) -> Column:
    """Description of a payment type code; anything else, null included, is EMPTY.

    ``parsed=True`` takes an integer column as it is instead of parsing text.
    """
    code = _col(c) if parsed else whole_number(c)
    expr = None
    for key, text in PAYMENT_TYPES.items():
        expr = (F.when(code == key, F.lit(text)) if expr is None
                else expr.when(code == key, F.lit(text)))
    return expr.otherwise(F.lit("EMPTY"))


def zone_label(borough, zone) -> Column:
    """``Borough/Zone`` with a null part left out (``Unknown/`` for a null zone)."""
    return F.concat_ws("", _col(borough), F.lit("/"), _col(zone))


def calendar_columns(ts) -> dict[str, Column]:
    """Year, quarter, month and a ``2020/Q1`` label of a timestamp."""
    col = _col(ts)
    year = F.year(col)
    quarter = F.quarter(col)
    return {
        "trip_year": year,
        "trip_quarter": quarter,
        "trip_month": F.month(col),
        "year_quarter": F.concat(year.cast("string"), F.lit("/Q"), quarter.cast("string")),
    }


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zoneless timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts))


def elapsed_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def elapsed_whole(start, end, unit: str = "SECOND") -> Column:
    """Whole ``unit``s elapsed, truncated toward zero."""
    return F.timestamp_diff(unit, _col(start), _col(end))


def elapsed_hours(start, end) -> Column:
    """Fractional hours elapsed: seconds elapsed divided by 3600."""
    return elapsed_micros(start, end) / F.lit(3_600_000_000.0)


def minutes_crossed(start, end) -> Column:
    """Minute boundaries crossed: end's minute minus start's minute.

    From 00:00:59 to 00:01:01 this is 1, where truncated minutes give 0.
    """
    per_minute = F.lit(60_000_000)
    return (F.floor(epoch_micros(end) / per_minute)
            - F.floor(epoch_micros(start) / per_minute)).cast("bigint")


def utc_text_to_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse zoneless text as a UTC instant, null when it does not parse.

    The offset is appended before parsing, so the result does not depend on
    the session time zone.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit("+00:00")), F.lit(fmt + "XXX"))


def from_epoch_ms(c) -> Column:
    """The instant some milliseconds after 1970-01-01 UTC, from a number or numeric text.

    Fractions of a millisecond are dropped; anything non-numeric gives null.
    """
    millis = _col(c).cast("string").try_cast("decimal(38,6)").try_cast("bigint")
    return F.timestamp_millis(millis)


def from_epoch_seconds(c) -> Column:
    """The instant some whole seconds after 1970-01-01 UTC; null when not a whole number."""
    return F.timestamp_seconds(whole_number(c, "bigint"))
