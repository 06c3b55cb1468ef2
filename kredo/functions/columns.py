"""Small Column expressions shared by many jobs.  All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kredo.schemas import BIN_LABELS


def day_of(ts: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(ts)


def round_half_up_long(value: Column | str) -> Column:
    """Decimal money rounded half away from zero to a whole number, as bigint.

    Casting a decimal to an integer would truncate, so round first.
    """
    return F.round(value, 0).cast("long")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(F.col(num) if isinstance(num, str) else num,
                        F.col(den) if isinstance(den, str) else den).cast("double")


def rating_bin(rating: Column | str) -> Column:
    """Right-closed one-point bin label '(k-1, k]' for k in 0..5, else NULL."""
    r = F.col(rating) if isinstance(rating, str) else rating
    k = F.ceil(r)
    inside = (r > F.lit(-1.0)) & (r <= F.lit(5.0))
    return F.when(inside, F.concat(F.lit("("), (k - 1).cast("string"), F.lit(", "), k.cast("string"), F.lit("]")))


def rating_bin_upper(rating: Column | str) -> Column:
    """Upper bound k of the bin of ``rating``; NULL outside (-1, 5]."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when((r > F.lit(-1.0)) & (r <= F.lit(5.0)), F.ceil(r).cast("int"))


def rating_category(rating: Column | str, good_from: float = 4.0, bad_below: float = 3.0) -> Column:
    """Good at or above ``good_from``, Bad below ``bad_below``, else Fine (NULL too)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= F.lit(good_from), "Good").when(r < F.lit(bad_below), "Bad").otherwise("Fine")


def percent_half_even(count: Column, total: Column) -> Column:
    """100 * count / total rounded half to even to two decimals; 0 when total is 0.

    ``rint`` on the value times 100 gives the same ties as pandas rounding.
    """
    pct = F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))
    return F.coalesce(F.rint(pct * F.lit(100.0)) / F.lit(100.0), F.lit(0.0))


def phone_number(raw: Column | str) -> Column:
    """Ten-digit number a raw phone spelling denotes, or NULL.

    Devanagari digits become ASCII digits.  A letter after at least ten
    digits begins a pasted address, which is cut off, and a trailing ".0" is
    the trace of a number column.  Of what is left only digits count, the
    last ten when there are as many.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    plain = F.translate(r, "०१२३४५६७८९", "0123456789")
    number = F.regexp_replace(plain, r"(?s)^((?:[^0-9]*[0-9]){10}\P{L}*)\p{L}.*$", "$1")
    digits = F.regexp_replace(F.regexp_replace(number, r"(?:\.0)?\s*$", ""), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
