"""Strict JSON acceptance on top of Spark's variant parser.

The producers' parser accepts exactly one JSON value per message, reads a
bare ``NaN`` as a number and lets a repeated key keep its last value.
``try_parse_json`` differs in three ways, each corrected here without leaving
the JVM:

* it stops after the first value and ignores trailing text, so a structural
  scan rejects anything after the first value;
* it rejects bare ``NaN``/``Infinity``, so a message that fails to parse and
  holds such a token is parsed again with the token read as ``null`` (NaN) or
  an overflowing number (Infinity);
* it rejects repeated keys unless ``spark.sql.variant.allowDuplicateKeys`` is
  on, which ``fleetlake.session.configure`` sets (the last value wins).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r]"
# A JSON string literal; possessive quantifiers keep long strings off the stack.
_STRING = '"(?:[^"\\\\]++|\\\\.)*+"'
# A bare non-finite token in value position: after ':', '[' or ',' and before
# ',', ']' or '}'.
_NAN = f"([:\\[,]{_WS}*+)NaN(?={_WS}*+[,\\]}}])"
_INF = f"([:\\[,]{_WS}*+)(-?)Infinity(?={_WS}*+[,\\]}}])"


def strip_ws(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\r"))


def has_non_finite(text: Column) -> Column:
    return text.contains("NaN") | text.contains("Infinity")


def with_non_finite_fixed(text: Column) -> Column:
    fixed = F.regexp_replace(text, _NAN, "$1null")
    return F.regexp_replace(fixed, _INF, "$1$21e999")


def parse_strict(text: Column, fixed: Column | None = None) -> Column:
    """Parse ``text`` into a variant, null unless it is valid JSON (NaN allowed).

    ``fixed`` is ``text`` with non-finite tokens rewritten; it is only parsed
    when ``text`` itself does not parse.
    """
    if fixed is None:
        fixed = with_non_finite_fixed(text)
    return F.coalesce(F.try_parse_json(text), F.when(has_non_finite(text), F.try_parse_json(fixed)))


def is_single_value(text: Column) -> Column:
    """True when nothing but white space follows the first JSON value in ``text``.

    Assumes ``text`` parsed.  Fast path: the text starts an object and its
    first ``}`` is the last character, so it closes the only one.  Otherwise string
    literals are blanked, runs of other characters collapse to one token, and
    a depth scan checks that the first value closes exactly at the end.
    """
    trimmed = strip_ws(text)
    fast = trimmed.startswith("{") & (F.instr(trimmed, "}") == F.length(trimmed))
    masked = F.regexp_replace(trimmed, _STRING, "0")
    tokens = F.regexp_replace(masked, "[^\\[\\]{}]++", "0")
    chars = F.split(tokens, "")
    init = F.struct(F.lit(0).alias("d"), F.lit(False).alias("closed"), F.lit(False).alias("bad"))

    def step(acc, c):
        opening = (c == "{") | (c == "[")
        closing = (c == "}") | (c == "]")
        depth = acc["d"] + F.when(opening, 1).when(closing, -1).otherwise(0)
        return F.struct(
            depth.alias("d"),
            (acc["closed"] | (closing & (depth == 0))).alias("closed"),
            (acc["bad"] | acc["closed"]).alias("bad"),
        )

    scan = F.aggregate(chars, init, step)
    # A top-level scalar is single when it is one token: a blanked string, a
    # number or a literal.
    scalar_ok = masked.rlike("^(0|-?[0-9][0-9.eE+-]*|true|false|null)$")
    container = trimmed.startswith("{") | trimmed.startswith("[")
    return F.when(fast, True).when(container, scan["closed"] & ~scan["bad"]).otherwise(scalar_ok)


def json_kind(v: Column) -> Column:
    """First three letters of a variant's type: OBJ, ARR, STR, BIG, DEC, DOU, BOO, VOI, ..."""
    return F.left(F.schema_of_variant(v), F.lit(3))


# Numeric variant types: BIGINT, DECIMAL, DOUBLE, INT, SMALLINT, TINYINT, FLOAT.
_NUMBER_KINDS = ("BIG", "DEC", "DOU", "INT", "SMA", "TIN", "FLO")


def is_json_number(v: Column) -> Column:
    return v.isNotNull() & json_kind(v).isin(*_NUMBER_KINDS)


def number_or_null(v: Column) -> Column:
    """The double value of a JSON number; null for anything else."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def number_as_string(text: Column, key: str) -> Column:
    """A variant string holding the number at ``key`` as JSON text, with its decimal point."""
    return F.parse_json(F.concat(F.lit('"'), F.from_json(text, f"{key} string")[key], F.lit('"')))


def is_container(v: Column) -> Column:
    return v.isNotNull() & json_kind(v).isin("OBJ", "ARR")


def text_or_null(v: Column) -> Column:
    """A JSON string as sent, a number or boolean as its JSON text; null for null/missing."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(v, "$", "string")
    )
