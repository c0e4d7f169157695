"""Column expressions that decode MySQL dump statements without leaving the JVM.

A dump line ``INSERT INTO `t` [(`a`,...)] VALUES (…),(…);`` holds many value
tuples. Values are bare numbers, a bare ``NULL``, or single-quoted strings with
MySQL escapes. The patterns below are Java regular expressions applied by Spark's
``regexp_extract_all``. Quantifiers are possessive, so a megabyte-long statement
never backtracks or overflows the regex stack, and every match is anchored with
``\\G`` to the end of the previous one, so matching never restarts inside a quoted
string: a quote, comma or ``),(`` inside a title stays part of the title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A single-quoted MySQL string; inside it a backslash escapes the next character,
# whatever it is: "." would stop at line separators such as U+2028.
QUOTED = r"'(?:[^'\\]++|\\[\s\S])*+'"

# One value tuple, anchored to the end of the previous tuple. A closing parenthesis
# ends it only before the next tuple or the end of the statement, so a value with
# parentheses of its own spoils its tuple and not those after it.
TUPLE = (
    r"\G\s*+,?\s*+\((?:[^')]++|" + QUOTED + r"|\)(?!\s*+(?:,\s*+\(|;?\s*+$)))*+\)"
)

# One field of a tuple body with a comma put before it: any mix of quoted and
# unquoted text up to the next comma.
FIELD = r"\G,((?:[^',]++|" + QUOTED + r")*+)"

# What a field may be besides NULL: a number, or quoted strings side by side
# (MySQL reads 'a''b' as a'b).
NUMBER = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?$"
STRING = "^(?:" + QUOTED + ")++$"

# The start of a tuple that the end of the line cut off.
CUT_TUPLE = r"^\s*+,?\s*+\("

# MySQL escape sequences with a meaning of their own; any other \x gives x.
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\u0000", "Z": "\u001a"}

INSERT_PREFIX = "INSERT INTO"
VALUES_KEYWORD = "VALUES"


def values_text(line: Column) -> Column:
    """The text after the first ``VALUES`` keyword; a column list before it is skipped."""
    at = F.instr(line, VALUES_KEYWORD)
    return F.when(at > 0, F.substring(line, at + len(VALUES_KEYWORD), F.length(line)))


def tuple_matches(values: Column) -> Column:
    """The complete tuples of a statement, each with its leading separator and parentheses."""
    return F.regexp_extract_all(values, F.lit(TUPLE), 0)


def tuple_body(match: Column) -> Column:
    """The text between a matched tuple's outer parentheses, unchanged."""
    open_at = F.instr(match, "(")
    return F.substring(match, open_at + 1, F.length(match) - open_at - 1)


def has_cut_tuple(values: Column, matches: Column) -> Column:
    """True when the statement ends inside a tuple that never closes."""
    consumed = F.aggregate(matches, F.lit(0), lambda acc, m: acc + F.length(m))
    rest = F.substring(values, consumed + 1, F.length(values))
    return rest.rlike(CUT_TUPLE)


def split_fields(body: Column) -> Column:
    """The raw fields of a tuple body, split at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD), 1)


def fields_cover(body: Column, fields: Column) -> Column:
    """True when the fields, joined by commas, give back the whole tuple body."""
    return F.array_join(fields, ",") == body


def unescape(quoted_body: Column) -> Column:
    """Decode the inside of a MySQL string literal.

    Escapes pair left to right, so splitting at each ``\\\\`` first leaves pieces in
    which every backslash starts an escape. In each piece ``''`` becomes ``'``, the
    named escapes map to their characters and any other ``\\x`` becomes ``x``; the
    pieces are then joined with single backslashes.
    """

    def piece(p: Column) -> Column:
        p = F.regexp_replace(p, "''", "'")
        for code, char in ESCAPES.items():
            p = F.regexp_replace(p, r"\\" + code, char.replace("\\", "\\\\"))
        return F.regexp_replace(p, r"(?s)\\(.)", "$1")

    return F.array_join(F.transform(F.split(quoted_body, r"\\\\", -1), piece), "\\")


def decode_field(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """Decode one raw field to ``data_type``; return (value, fits).

    A bare ``NULL`` is null and fits any column; the quoted text ``'NULL'`` is the
    string ``NULL``. Any other bare text must be a number. Numbers must cast exactly, or
    the field does not fit.
    """
    is_null = raw == "NULL"
    quoted = raw.startswith("'")
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    # Most strings hold no escape at all; only those with a backslash or a doubled
    # quote go through the unescaping expressions.
    plain = ~(inner.contains("\\") | inner.contains("''"))
    text = F.when(quoted & plain, inner).when(quoted, unescape(inner)).otherwise(raw)
    if isinstance(data_type, T.StringType):
        value = F.when(is_null, F.lit(None).cast("string")).otherwise(text)
        fits = is_null | raw.rlike(NUMBER) | raw.rlike(STRING)
    else:
        cast = text.try_cast(data_type)
        value = F.when(is_null, F.lit(None).cast(data_type)).otherwise(cast)
        fits = is_null | (cast.isNotNull() & (raw.rlike(NUMBER) | raw.rlike(STRING)))
    return value, fits
