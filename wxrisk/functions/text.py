"""Text helpers as Column expressions: CSV fields and percent-encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field ends at the first ';' outside double quotes, wherever in it they open; a
# quote that nothing closes is a sign like others. A quoted field is one pair of
# quotes ('""' inside escapes one). The repetitions are possessive: matching needs
# no stack, however long the field.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = r'(?:[^;"]++|"[^"]*+"|"(?=[^"]*+\z))*+'
BYTE_ORDER_MARK = "﻿"
CATALOG_HEADER = "id_localita;localita"


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, r"\r\z", "")


def unquote(field: Column) -> Column:
    """Drop a field's enclosing double quotes and turn '""' into '"'."""
    quoted = field.rlike(rf"^{_QUOTED}\z")
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_field(line: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a ';'-separated line, quotes honoured;
    null when the line has fewer fields."""
    prefix = "".join(rf"{_FIELD};" for _ in range(index))
    pattern = rf"^{prefix}({_FIELD})"
    has = line.rlike(rf"^{prefix}") if index else F.lit(True)
    return F.when(has & line.isNotNull(), unquote(F.regexp_extract(line, pattern, 1)))


def has_exactly_two_fields(line: Column) -> Column:
    return line.rlike(rf"^{_FIELD};{_FIELD}\z")


def percent_encode(text: Column) -> Column:
    """Percent-encode the UTF-8 bytes of ``text``, keeping A-Z a-z 0-9 - . _ ~.

    ``url_encode`` is form encoding, so three characters are fixed up: a
    space must be %20 rather than '+', '*' must be encoded and '~' kept.
    """
    enc = F.url_encode(text)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))
