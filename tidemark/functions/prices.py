"""Price parsing, percent change, rounding and display texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import as_col

# A decimal number with optional sign, fraction and exponent, or NaN / Infinity
# in any case, with surrounding white space allowed.
PRICE_TEXT_PATTERN = (r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                      r"|[+-]?[iI][nN][fF][iI][nN][iI][tT][yY]|[nN][aA][nN])\s*$")


def parse_price(text: Column | str) -> Column:
    """Price text as a double; anything that is not a plain number gives null, never an error."""
    t = as_col(text)
    return F.when(t.rlike(PRICE_TEXT_PATTERN), t.try_cast("double"))


def percent_change(price: Column | str, ref: Column | str) -> Column:
    """``(price - ref) / ref * 100``; null for a null or zero reference, NaN when a price is NaN."""
    p = as_col(price)
    r = as_col(ref)
    return F.when(r != 0, (p - r) / r * 100)


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """``rint(x * 10^d) / 10^d`` in double precision: exact halves go to the even neighbour."""
    c = as_col(x)
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def _fixed_two(x: Column) -> Column:
    """Two-decimal text with thousands commas, rounded from the exact binary value."""
    return (F.when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .otherwise(F.format_number(x, 2)))


def price_text(x: Column | str) -> Column:
    """Price for display, such as ``1,234.50`` or ``-0.10``; NaN gives ``nan``."""
    return _fixed_two(as_col(x))


def change_text(pct: Column | str, minutes: int) -> Column:
    """Signed change text such as ``+1.25% (10m)``; null when the change is null.

    The sign is ``+`` unless the formatted value starts with ``-`` (negative
    values rounding to zero show ``-0.00``); NaN gives ``+nan``.
    """
    c = as_col(pct)
    digits = F.regexp_replace(_fixed_two(c), ",", "")
    signed = F.when(digits.startswith("-"), digits).otherwise(F.concat(F.lit("+"), digits))
    return F.when(c.isNotNull(), F.concat(signed, F.lit(f"% ({int(minutes)}m)")))


def padded_bounds(lo: Column | str, hi: Column | str, share: float = 0.15,
                  flat_share: float = 0.001) -> tuple[Column, Column]:
    """Chart bounds ``[lo - pad, hi + pad]``: pad is ``share`` of the spread, or ``flat_share`` of hi."""
    lo_c = as_col(lo)
    hi_c = as_col(hi)
    spread_pad = (hi_c - lo_c) * share
    pad = F.when(spread_pad == 0, hi_c * flat_share).otherwise(spread_pad)
    return lo_c - pad, hi_c + pad
