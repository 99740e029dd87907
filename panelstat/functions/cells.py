"""Column expressions that turn raw export bytes into clean, typed cells.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation on the executors; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one or more Unicode white space characters
# (spaces, tabs, no-break spaces, ...). ``trim`` only removes ASCII spaces.
_WS = r"(?U)\s"

# Suppression markers that mean "no value" rather than a malformed value.
MISSING_MARKERS = ["", "..", ".", "nan"]


def line_word(line_no: Column) -> Column:
    """Number of the run of 64 consecutive lines that a line belongs to."""
    return F.shiftright(line_no, 6)


def line_bit(line_no: Column) -> Column:
    """The line's place in its run, as the one bit that is set in a 64-bit word."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), line_no.bitwiseAND(F.lit(63)))


def strip_bom(raw: Column, line_no: Column) -> Column:
    """Drop a UTF-8 byte-order mark from the first line of a file."""
    has_bom = (line_no == 1) & (F.substring(raw, 1, 3) == F.lit(bytes.fromhex("efbbbf")))
    return F.when(has_bom, F.substring(raw, 4, 2147483647)).otherwise(raw)


def decode_line(raw: Column, line_no: Column, encoding: Column) -> Column:
    """Decode one landed line with its file's encoding.

    The byte-order mark of line 1 and one trailing carriage return are removed.
    UTF-8 files are reinterpreted without re-validation (the landing was
    already classified as valid UTF-8); Latin-1 maps every byte to a character.
    """
    body = strip_bom(raw, line_no)
    text = F.when(encoding == F.lit("latin-1"), F.decode(body, "ISO-8859-1")).otherwise(
        body.cast("string")
    )
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def split_cells(line: Column) -> Column:
    """Split a decoded line on ``;`` keeping empty trailing cells."""
    return F.split(line, ";", -1)


def unquote(cell: Column) -> Column:
    """Remove enclosing double quotes; ``""`` inside becomes ``"``."""
    enclosed = (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"')
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(cell: Column) -> Column:
    """Strip leading and trailing Unicode white space (a character-set trim,
    no regular expression)."""
    return F.btrim(cell, F.lit(UNICODE_WHITE_SPACE))


def clean_label(cell: Column) -> Column:
    """Unquote and strip a label cell; an empty label is NULL."""
    return F.nullif(strip_ws(unquote(cell)), F.lit(""))


def header_name(cell: Column) -> Column:
    """Normalise a header cell: white space and enclosing quotes removed."""
    return strip_ws(unquote(strip_ws(cell)))


def strip_region_code(label: Column) -> Column:
    """Remove a leading code of exactly two digits and the white space after it.

    ``07  Sierra`` becomes ``Sierra``; ``123 X`` keeps its text.
    """
    return F.regexp_replace(label, rf"^[0-9]{{2}}{_WS}+", "")


def number_status(cell: Column) -> Column:
    """Classify a value cell: ``number``, ``missing`` (a suppression marker) or ``junk``."""
    s = strip_ws(cell)
    return (
        F.when(s.isNull(), F.lit("missing"))
        .when(s.isin(MISSING_MARKERS), F.lit("missing"))
        .when(_numeric_text(s).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def _numeric_text(stripped: Column) -> Column:
    # Every '.' is a thousands mark and ',' is the decimal mark.
    return F.replace(F.replace(stripped, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def parse_number(cell: Column) -> Column:
    """Locale-formatted number -> double; markers and junk become NULL.

    ``1.234.567`` -> 1234567, ``1.234,5`` -> 1234.5, ``-3,5`` -> -3.5,
    ``1.5`` -> 15; ``..``, ``nan``, ``inf``, ``1d``, ``n/d``, ``-`` -> NULL.
    """
    s = strip_ws(cell)
    t = _numeric_text(s)
    ok = (~s.isin(MISSING_MARKERS)) & t.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    return F.when(ok, t.cast("double"))


def period_freq(period: Column) -> Column:
    """Frequency of a stripped period code: ``month``, ``quarter``, ``year`` or NULL."""
    return (
        F.when(period.rlike(r"^[0-9]{4}M(0[1-9]|1[0-2])\z"), F.lit("month"))
        .when(period.rlike(r"^[0-9]{4}T[1-4]\z"), F.lit("quarter"))
        .when(period.rlike(r"^[0-9]{4}\z"), F.lit("year"))
    )


def period_date(period: Column, freq: Column | None = None) -> Column:
    """First day of the period a code names; NULL for malformed codes.

    Pass the already computed ``freq`` of the code to avoid matching twice.
    The frequency guard admits only valid months and quarters, so building
    the date cannot fail.
    """
    freq = period_freq(period) if freq is None else freq
    year = F.substring(period, 1, 4).cast("int")
    month = (
        F.when(freq == "month", F.substring(period, 6, 2).cast("int"))
        .when(freq == "quarter", F.substring(period, 6, 1).cast("int") * 3 - 2)
        .otherwise(F.lit(1))
    )
    return F.when(freq.isNotNull(), F.make_date(year, month, F.lit(1)))
