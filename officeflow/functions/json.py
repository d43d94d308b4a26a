"""Typed reads of JSON text.

Members are read as VARIANT through a declared schema, so a number written as a
string, a JSON null and a missing key are all told apart from a real number, and
of a repeated key the last one counts.  Text is JSON only as a whole: what stands
after the first value, or a body that was cut off, makes it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_INTEGER_TEXT = r"^-?(0|[1-9][0-9]*)$"


def is_json(text: Column | str) -> Column:
    """Whether a text is exactly one JSON value: in a list it is one item, in an object one member."""
    t = F.col(text) if isinstance(text, str) else text
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    whole = F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}"))) == F.array(F.lit("v"))
    return F.coalesce(alone & whole, F.lit(False))


def members(text: Column | str, schema: str) -> Column:
    """The members of a JSON object that ``schema`` names, or NULL if the text is not JSON."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(is_json(t), F.from_json(t, schema))


def kind(value: Column) -> Column:
    """The JSON type of a member, e.g. ``BIGINT`` or ``STRING``."""
    return F.call_function("schema_of_variant", value)


def _value(member: Column, name: str) -> Column:
    return F.call_function("try_variant_get", member, F.lit("$"), F.lit(name))


def number(member: Column) -> Column:
    """The member as a double when it is a JSON number, else NULL."""
    return F.when(kind(member).rlike(_NUMBER_TYPES), _value(member, "double"))


def integer(member: Column, text: Column, path: str, kind_name: str) -> Column:
    """The member when it is a JSON integer (no point or exponent) in range.

    ``text`` is the JSON text it came from, at ``path``: the parsed value alone does
    not tell ``1024`` from ``1024.0``, the written token does.
    """
    raw = F.get_json_object(text, path)
    return F.when(kind(member).rlike(_INTEGER_TYPES) & raw.rlike(_INTEGER_TEXT), _value(member, kind_name))


def string(member: Column) -> Column:
    """The member when it is a JSON string, else NULL."""
    return F.when(kind(member) == F.lit("STRING"), _value(member, "string"))
