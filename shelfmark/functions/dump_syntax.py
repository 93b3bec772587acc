"""Column expressions for the catalogue dump's line grammar.

Every function here builds a JVM-side Spark expression (no Python UDF), so the
parsing stays inside whole-stage code generation. Lines are stripped of
leading and trailing Unicode whitespace, then claimed by the first rule that
matches, in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a line or piece is stripped:
# ASCII tab, line feed, vertical tab, form feed, carriage return and space; the
# separators U+001C-U+001F; and the Unicode spaces U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
#: The same characters in a row: trimming by them takes a fraction of the time that a pattern takes.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Line kinds, tested in this order on the stripped line; the first match wins.
# (kind, prefix); review lines are recognised by content instead of a prefix.
PREFIX_RULES = [
    ("id", "Id:"),
    ("asin", "ASIN:"),
    ("title", "title:"),
    ("group", "group:"),
    ("salesrank", "salesrank:"),
    ("similar", "similar:"),
    ("categories", "categories:"),
    ("path", "|"),
    ("reviews", "reviews:"),
]
# A review line contains both words; 'cutomer' is the dump format's own spelling.
REVIEW_MARKERS = ("cutomer", "helpful")

# Review dates are year-month-day with one- or two-digit month and day.
DATE_FORMAT = "yyyy-M-d"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (the set in WHITESPACE_CLASS)."""
    return F.btrim(c, F.lit(WHITESPACE))


def line_kind(stripped: Column) -> Column:
    """The kind of a stripped line, or NULL for lines no rule claims."""
    expr = F.when(stripped.contains(REVIEW_MARKERS[0]) & stripped.contains(REVIEW_MARKERS[1]), F.lit("review"))
    for kind, prefix in reversed(PREFIX_RULES):
        expr = F.when(stripped.startswith(prefix), F.lit(kind)).otherwise(expr)
    return expr


def colon_field(stripped: Column) -> Column:
    """The stripped text between the first and second colon ('' if none)."""
    return strip(F.split_part(stripped, F.lit(":"), F.lit(2)))


def after_first_colon(stripped: Column) -> Column:
    """All text after the first colon, stripped (used for titles)."""
    return strip(F.coalesce(F.get(F.split(stripped, ":", 2), 1), F.lit("")))


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def to_int(c: Column) -> Column:
    """Integer value of a text piece, NULL when it is not an integer."""
    return c.try_cast("int")


def to_double(c: Column) -> Column:
    """Value of a decimal number, NULL for anything else (a cast alone also takes ``4.5f`` or ``0x1p3``)."""
    return F.when(c.rlike(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def to_date(c: Column) -> Column:
    """A real calendar date written year-month-day, else NULL (no exception under ANSI)."""
    return F.when(c.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, DATE_FORMAT))


def space_pieces(stripped: Column) -> Column:
    """Split on single spaces, keeping empty pieces (the reviews line rule)."""
    return F.split(stripped, " ", -1)


def nonempty_space_pieces(stripped: Column) -> Column:
    """Split on single spaces and drop the empty pieces (the review line rule)."""
    return F.array_remove(F.split(stripped, " ", -1), "")


def path_tokens(stripped: Column) -> Column:
    """A category path line as its raw tokens, root first: split on '|', strip, drop empties."""
    return F.filter(F.transform(F.split(stripped, r"\|", -1), strip), lambda t: t != "")


def similar_tokens(stripped: Column) -> Column:
    """The similar list: text between first and second colon split on exactly two spaces."""
    return F.transform(F.split(colon_field(stripped), "  ", -1), strip)


def category_name(token: Column) -> Column:
    """Name part of a 'Name[id]' token: text before the first '[', stripped; NULL if empty."""
    return empty_to_null(strip(F.substring_index(token, "[", 1)))


def category_id(token: Column) -> Column:
    """Id part of a 'Name[id]' token: text after the last '[', trailing ']' removed, as an integer."""
    return to_int(strip(F.rtrim(F.substring_index(token, "[", -1), F.lit("]"))))


def trimmed_length(c: Column) -> Column:
    """Length in characters after removing trailing spaces (spaces beyond a limit are allowed)."""
    return F.length(F.rtrim(c))
