"""Column expressions over term names ("Fall 2014") and term codes (1149).

A term code is ``(calendar year - 1900) * 10`` plus a season digit, and the
academic year starts in Fall, so Winter, Spring and Summer terms belong to the
academic year named after the previous calendar year.  All expressions are
built-in Spark functions, so they stay inside whole-stage code generation and
never raise on dirty text (ANSI mode is on by default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names that start a term name, and the digit each season has in a term code.
SEASON_DIGITS = {"Winter": 1, "Spring": 3, "Summer": 6, "Fall": 9}

# Seasons whose terms belong to the academic year that began the previous Fall.
# Matched case-sensitively anywhere in the term name.
OFF_SEASON_PATTERN = "Spring|Winter|Summer"

# Moving a term code on by this much gives the same season one year later.
ONE_YEAR = 10

# The season excluded from first-year term counts, and the season a return is measured in.
SKIPPED_SEASON = "Summer"
ANCHOR_SEASON = "Fall"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_pieces(term_name: Column | str) -> Column:
    """Array of the pieces of a term name split at every single space.

    "Fall  2014" gives ["Fall", "", "2014"]; empty pieces are kept.
    """
    return F.split(_col(term_name), " ")


def name_piece(term_name: Column | str, index: int) -> Column:
    """The piece at a 0-based position, NULL when the name has fewer pieces."""
    return F.get(name_pieces(term_name), index)


def mentions_off_season(term_name: Column | str) -> Column:
    """Whether the name contains Spring, Winter or Summer (case-sensitive); NULL for NULL.

    Plain substring tests, equivalent to matching ``OFF_SEASON_PATTERN``
    without running a regular expression per row.
    """
    c = _col(term_name)
    tests = [c.contains(name) for name in OFF_SEASON_PATTERN.split("|")]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def off_season(term_name: Column | str) -> Column:
    """True when the name mentions Spring, Winter or Summer; false for NULL names."""
    return F.coalesce(mentions_off_season(term_name), F.lit(False))


def whole_number(text: Column | str) -> Column:
    """Text read as a whole number, NULL when empty, missing or not numeric."""
    return _col(text).try_cast("int")


# Casts also read Java's literals, such as "2014f" or "NaN".
_DECIMAL = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def lenient_number(text: Column | str) -> Column:
    """Text read as a decimal number; bad text gives NULL instead of an error."""
    return F.when(_col(text).rlike(_DECIMAL), _col(text).try_cast("double"))


def truncate_to_int(x: Column | str) -> Column:
    """Truncation toward zero, NULL when out of integer range."""
    return _col(x).try_cast("int")


def season(term_name: Column | str) -> Column:
    """First piece of the term name, as written (no trimming or case change).

    Same as piece 0 of ``name_pieces``, without building the array.
    """
    return F.substring_index(_col(term_name), " ", 1)


def second_piece(term_name: Column | str) -> Column:
    """Piece 1 of ``name_pieces`` without building the array; NULL without a space."""
    c = _col(term_name)
    return F.when(F.instr(c, " ") > 0, F.substring_index(F.substring_index(c, " ", 2), " ", -1))


def calendar_year(term_name: Column | str) -> Column:
    """Second piece of the term name read as a whole number."""
    return whole_number(second_piece(term_name))


def academic_year(term_name: Column | str) -> Column:
    """Calendar year, minus one for Winter, Spring and Summer terms."""
    year = calendar_year(term_name)
    return F.when(mentions_off_season(term_name), year - 1).otherwise(year)


def season_digit(term: Column | str) -> Column:
    return _col(term) % 10


def code_year(term: Column | str) -> Column:
    """Calendar year encoded in a term code."""
    return F.lit(1900) + F.floor(_col(term) / 10).cast("int")
