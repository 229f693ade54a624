"""String expressions used by the view-log cleaning rules.

Everything here returns a Spark ``Column`` built from JVM-side functions, so the
cleaning step runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace()`` counts as white space: ASCII controls
# TAB..CR, the separators U+001C..U+001F, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE
# MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.  Written as a Java regex class.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# The same characters as a plain string, for ``btrim``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# One CSV field after a leading comma: a quoted field (doubled quotes inside, an
# optional unquoted tail after the closing quote, or no closing quote at all, in
# which case it runs to the end of the line), else an unquoted run up to the next
# comma.  Possessive quantifiers keep the match linear on kilobyte-long junk lines.
CSV_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'

# Splits a raw quoted field into its quoted content and the tail after the
# closing quote.
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)(?:"(.*))?\z'


# A line whose fields are all quoted, with no comma or quote inside.
ALL_QUOTED = r'^"[^",]*+"(?:,"[^",]*+")*+\z'


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space as ``str.strip()`` does; inner text and case stay."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def drop_one_trailing_cr(c: Column) -> Column:
    """Remove a single trailing carriage return left by CRLF exports."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def csv_fields(line: Column) -> Column:
    """Split one line into its raw CSV fields (quotes still in place), as an array.

    For quoted lines a comma is prepended so that every field, the first
    included, is matched after a delimiter; this keeps empty leading and
    trailing fields.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    # Lines without any quote character split on every comma; only quoted lines need the tokenizer.
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote_field(raw: Column) -> Column:
    """Decode one raw CSV field: drop the enclosing quotes and undouble inner quotes.

    Text after a closing quote is kept as it is, and a field with no closing quote
    keeps everything up to the end of the line.
    """
    content = F.regexp_replace(F.regexp_extract(raw, QUOTED_FIELD, 1), '""', '"')
    tail = F.regexp_extract(raw, QUOTED_FIELD, 2)
    return F.when(raw.startswith('"'), F.concat(content, tail)).otherwise(raw)


def without_plain_quotes(line: Column) -> Column:
    """The line without its quotes if every field is quoted and none holds a comma or quote; other lines as they are."""
    return F.when(line.contains('"') & line.rlike(ALL_QUOTED), F.translate(line, '"', "")).otherwise(line)


def record_fields(line: Column, unquoted: Column) -> Column:
    """The fields of one CSV line, decoded and without edge white space, as an array.

    ``unquoted`` is the line as :func:`without_plain_quotes` gives it. If that holds visible ASCII characters alone, with spaces
    only inside fields, splitting it at its commas is all there is to do. Nearly all lines are like that; the others are decoded
    and trimmed field by field.
    """
    at_an_edge = unquoted.contains(" ,") | unquoted.contains(", ") | unquoted.startswith(" ") | unquoted.endswith(" ")
    return F.when(unquoted.rlike("[^ !#-~]") | at_an_edge, F.transform(
        csv_fields(line), lambda raw: strip_whitespace(unquote_field(raw)))).otherwise(F.split(unquoted, ",", -1))


def normalized_header(c: Column) -> Column:
    """Header text compared loosely: one BOM and CR dropped, case folded, spaces around commas removed."""
    body = F.regexp_replace(drop_one_trailing_cr(c), r"^\uFEFF", "")
    body = F.regexp_replace(body, rf"{WHITESPACE_CLASS}*,{WHITESPACE_CLASS}*", ",")
    return F.lower(strip_whitespace(body))
