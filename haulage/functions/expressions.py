"""Scalar building blocks.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation. Money and weights stay
decimal end to end; rounding is half away from zero (``F.round`` on a
decimal), never on doubles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, Rules

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c) -> Column:
    """NULL counts as zero."""
    return F.coalesce(_col(c), F.lit(0))


def round_half_up(c, places: int, as_type: str) -> Column:
    """Round a decimal half away from zero and fix its type."""
    return F.round(_col(c), places).cast(as_type)


def pincode_key(c) -> Column:
    """Postal-code join key: the first 20 characters, spaces trimmed at both ends."""
    return F.trim(F.substring(_col(c), 1, 20))


def parse_plain_decimal(c, places: int = 2) -> Column:
    """Read text as a decimal when it is a plain number, else NULL.

    A plain number is an optional sign, digits and optionally a point and
    more digits, after trimming spaces; thousands separators, exponents,
    '' and 'N/A' are unreadable. The value is rounded half away from zero.
    """
    text = F.trim(_col(c))
    exact = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(PLAIN_DECIMAL), F.round(exact, places)).try_cast(
        f"decimal(18,{places})"
    )


def unreadable_text(c) -> Column:
    """True when text is present but is not a plain number."""
    return _col(c).isNotNull() & parse_plain_decimal(c).isNull()


def parse_whole_number(c) -> Column:
    """Read text as an int when it is an optional sign and digits, else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def as_of_literal(as_of=None) -> Column:
    """The reporting clock as a zone-less timestamp literal."""
    if as_of is None:
        from haulage.config import DEFAULT_AS_OF

        as_of = DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, _dt.date):
        as_of = as_of.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def as_of_tag(as_of) -> str:
    """A path-safe tag for a reporting clock."""
    return str(as_of).replace(" ", "T").replace(":", "")


def calendar_days(end, start) -> Column:
    """Whole calendar days from ``start`` to ``end`` (midnights crossed)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def month_start(c) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def fiscal_year(c) -> Column:
    """April-to-March fiscal year, named by the calendar year it starts in."""
    ts = _col(c)
    return (F.year(ts) - F.when(F.month(ts) < 4, 1).otherwise(0)).cast("int")


def is_active(rules: Rules = DEFAULT_RULES) -> Column:
    """Bookings the report covers: reported service types, not cancelled."""
    return F.col("service_type_id").isin(*rules.active_service_types) & (
        zero_if_null("cancel_shipment") == 0
    )


def age_bucket(balance, age, buckets, overdue_label: str, closed_label: str) -> Column:
    """Receivables bucket, first matching rule wins.

    A non-positive balance is closed; otherwise the age picks a bucket. NULL
    comparisons are false, so a NULL balance is aged as open and a NULL age
    falls through to ``overdue_label``.
    """
    expr = F.when(_col(balance) <= 0, F.lit(closed_label))
    a = _col(age)
    for label, low, high in buckets:
        cond = a <= high if low is None else a.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(overdue_label))


_SIZE_CHECKS: dict = {}


def broadcast_if_bounded(df: DataFrame, max_bytes: int = 256 * 2**20) -> DataFrame:
    """Broadcast a lookup side only after measuring that it is small.

    The measurement runs one cheap job on the (already reduced) lookup
    table. Its answer is remembered for the same plan over files of the same
    size, so a table that has grown is measured again. A larger side is
    returned unchanged and joins by shuffle.
    """
    source_size = str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), source_size, max_bytes)
    if key not in _SIZE_CHECKS:
        texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
        row_size = sum(texts, F.lit(16 * len(df.columns)))
        size = df.agg(F.sum(row_size.cast("bigint"))).first()[0]
        _SIZE_CHECKS[key] = (size or 0) <= max_bytes
    return F.broadcast(df) if _SIZE_CHECKS[key] else df


def div_half_up(num, den, places: int, den_scale: int = 3) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    Decimal division already rounds half up at its own (larger) result
    scale; rounding that again to ``places`` is exact except when the first
    rounding lands precisely on a half-way point. Only then is the exact
    quotient compared with the half-way point by multiplication, and the
    result moved toward zero if the quotient lay below it. ``den`` must
    have at most ``den_scale`` decimals. NULL when ``den`` is 0.
    """
    r = F.try_divide(_col(num), _col(den))
    rounded = F.round(r, places)
    b = r.cast(f"decimal(24,{places + 1})")
    half = F.lit(5 * 10 ** -(places + 1)).cast(f"decimal(4,{places + 1})")
    tie = (r == b) & (F.pmod(F.abs(b) * F.lit(10 ** (places + 1)), F.lit(10)) == 5)
    beyond = F.abs(b * _col(den).cast(f"decimal(18,{den_scale})")) > F.abs(_col(num))
    toward_zero = F.when(r > 0, b - half).otherwise(b + half)
    return F.when(tie & beyond, toward_zero).otherwise(rounded)
