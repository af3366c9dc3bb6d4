"""Lenient parsing of one CSV line into the fixed seven-field policy schema.

The rules are those of a permissive CSV read, made explicit so that every
malformed field becomes null and no line fails:

* one trailing carriage return is removed;
* fields split on commas outside double quotes, and surrounding quotes go;
* fields bind by position; missing fields are null, extra fields are ignored;
* an empty field is null;
* integers are an optional '-' and digits only (' 42', '42.0', 'NA' are null);
* doubles are a decimal or exponent number, optionally space-padded, or 'NaN';
* strings are kept exactly, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policyflow import domain

# Two marks for use while a line is split: one for each field-separating comma,
# and one for the character that both begin with, where the text holds it.
MARK = "\u0001"
SEPARATOR_MARK = MARK + "s"
KEPT_MARK = MARK + "m"
# Whole-field patterns; \z anchors at the very end (a Java '$' would also
# match before a trailing line break).
INTEGER_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^ *[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)? *\z"
NAN_TEXT = "NaN"


def strip_carriage_return(line: str | Column) -> Column:
    """Remove one trailing carriage return, if present."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - F.lit(1))).otherwise(c)


def split_fields(line: Column) -> Column:
    """Array of the line's fields, split on commas outside double quotes.

    Reading left to right, the text between the 2k-th and (2k+1)-th quote is
    outside quotes: those pieces (even positions after splitting on '"') have
    their commas marked, the line is put back together and split on the mark.
    Linear in the line length.
    """
    pieces = F.split(F.replace(line, F.lit(MARK), F.lit(KEPT_MARK)), '"', -1)
    marked = F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(SEPARATOR_MARK))).otherwise(piece)
    )
    fields = F.split(F.array_join(marked, '"'), SEPARATOR_MARK, -1)
    return F.transform(fields, lambda field: F.replace(field, F.lit(KEPT_MARK), F.lit(MARK)))


def _unquoted(field: Column) -> Column:
    f = F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    return F.when(f != "", f)


def integer_field(field: Column) -> Column:
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(T.IntegerType()))


def double_field(field: Column) -> Column:
    return F.when(field == NAN_TEXT, F.lit(float("nan"))).when(
        field.rlike(DOUBLE_PATTERN), F.trim(field).try_cast(T.DoubleType())
    )


def parsed_fields(line: str | Column) -> list[Column]:
    """The seven typed value columns parsed from ``line``, named as in the schema."""
    fields = split_fields(strip_carriage_return(line))
    out = []
    for i, field in enumerate(domain.RAW_SCHEMA.fields):
        raw = _unquoted(F.get(fields, i))
        if isinstance(field.dataType, T.IntegerType):
            value = integer_field(raw)
        elif isinstance(field.dataType, T.DoubleType):
            value = double_field(raw)
        else:
            value = raw
        out.append(value.cast(field.dataType).alias(field.name))
    return out
