"""Text expressions used by listings: item labels, full names, search and amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that counts as blank when deciding whether a name part is empty.
_BLANK = r"^[\s\u00a0\u2000-\u200b\u3000\ufeff]*$"


def plain_number(c: Column | str) -> Column:
    """A double printed as a plain decimal: no exponent, no trailing zeros or point.

    500.0 gives ``500``, 1.5 gives ``1.5``, 1e7 gives ``10000000``.
    """
    c = F.col(c) if isinstance(c, str) else c
    fixed = c.try_cast("decimal(38,15)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.coalesce(trimmed, c.cast("string"))


def item_label(measurement: Column | str = "item_measurement",
               unit: Column | str = "item_measurement_type",
               name: Column | str = "item_name") -> Column:
    """``500mL Vinegar``: measurement, unit, one space, the name exactly as stored."""
    unit = F.col(unit) if isinstance(unit, str) else unit
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(plain_number(measurement), unit, F.lit(" "), name)


def full_name(first: str = "first_name", middle: str = "middle_name", last: str = "last_name") -> Column:
    """Name parts joined by single spaces, skipping parts that are null or blank; kept parts are not trimmed."""
    parts = F.array(F.col(first), F.col(middle), F.col(last))
    kept = F.filter(parts, lambda p: p.isNotNull() & ~p.rlike(_BLANK))
    return F.concat_ws(" ", kept)


def contains_text(columns: list[str], term: str | None) -> Column | None:
    """Case-insensitive literal substring match on any of the columns.

    ``%`` and ``_`` are ordinary characters.  An absent or empty term matches everything
    (returns None, meaning "no filter").
    """
    if term is None or term == "":
        return None
    needle = F.lit(term.lower())
    return reduce(lambda a, b: a | b, [F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False)) for c in columns])


def format_amount(c: Column | str, decimals: int = 2) -> Column:
    """Fixed decimals with thousands separators: ``1,234,567.89``, ``-1,234.50``, ``0.00``.

    Rounding follows the stored double's exact binary value, as JavaScript's ``toFixed``
    does: 1.005 is slightly below 1.005 and prints ``1.00``.  A value exactly halfway
    (such as 0.125, which is exact in binary) rounds away from zero.  ``format_number``
    rounds the exact value half-to-even, so exact ties are rounded as decimals first.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** decimals)
    scaled = F.abs(c) * F.lit(scale)
    exact_tie = ((c * F.lit(8.0)) == F.floor(c * F.lit(8.0))) & ((scaled - F.floor(scaled)) == F.lit(0.5))
    tie_text = F.format_number(F.round(c.cast("decimal(38,10)"), decimals), decimals)
    return F.when(exact_tie, tie_text).otherwise(F.format_number(c, decimals))


def coerce_booleans(df, columns: list[str], strict: bool = True):
    """Read text columns as booleans.

    Strict: true only for exactly ``true``, anything else false.  Lenient: ``true`` or
    ``false`` in any case; other text becomes null in the boolean column and stays as it was
    in ``<column>_text``.
    """
    for c in columns:
        text = F.col(c)
        if strict:
            df = df.withColumn(c, F.coalesce(text == F.lit("true"), F.lit(False)))
        else:
            lowered = F.lower(text)
            df = df.withColumn(f"{c}_text", text).withColumn(
                c, F.when(lowered.isin("true", "false"), lowered == F.lit("true")))
    return df
