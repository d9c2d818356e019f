"""Text column expressions: white space, blank values, ticker spellings, names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# The same set as a regular-expression character class (Java and RE2 syntax).
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TICKER_STYLES = ("as_is", "compact", "dash")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space (tabs, newlines, no-break spaces) at both ends."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def squeeze_ws(c: Column | str) -> Column:
    """Strip both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), WHITESPACE_CLASS + "+", " ")


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def dash_ticker(c: Column | str) -> Column:
    """Vendor spelling: every '.' becomes '-' (``BRK.B`` -> ``BRK-B``)."""
    return F.translate(_col(c), ".", "-")


def compact_ticker(c: Column | str) -> Column:
    """Dot-dropping spelling: the first '.' is removed (``BRK.B`` -> ``BRKB``)."""
    return F.regexp_replace(_col(c), r"^([^.]*)\.", "$1")


def styled_ticker(c: Column | str, style: str) -> Column:
    """Strip a raw ticker and apply one spelling style.

    ``as_is`` keeps the stripped spelling, ``compact`` drops the first dot and
    ``dash`` turns every dot into a dash. Stripping always comes first.
    """
    stripped = strip_ws(c)
    if style == "as_is":
        return stripped
    if style == "compact":
        return compact_ticker(stripped)
    if style == "dash":
        return dash_ticker(stripped)
    raise ValueError(f"unknown ticker style {style!r}; expected one of {TICKER_STYLES}")


def ticker_key(c: Column | str) -> Column:
    """The join key of a ticker across tables: stripped, dash style, empty as NULL."""
    return blank_to_null(styled_ticker(c, "dash"))


def snake_case(c: Column | str) -> Column:
    """Lower-case; spaces and '-' become '_'; dots are removed."""
    return F.translate(F.lower(_col(c)), " -.", "__")


def first_year(c: Column | str) -> Column:
    """The first run of exactly four digits as an int, else NULL (``2013 (1888)`` -> 2013)."""
    digits = F.regexp_extract(_col(c), r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(digits != "", digits.cast("int"))
