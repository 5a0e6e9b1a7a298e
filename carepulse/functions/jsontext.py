"""JSON texts whose numbers keep the text they were written in."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A number outside of any string, with everything before it since the last one.
_NUMBER_LITERAL = (r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                   r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?=\s*+(?:[,}\]]|\z))")
_NUMERIC_TEXT = r"^\s*[+\-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+\-]?[0-9]+)?\s*\z"


def parse_json(text: Column | str) -> Column:
    """VARIANT of a JSON text with every number as the text it was written in; null when it isn't JSON."""
    return F.try_parse_json(F.regexp_replace(text, _NUMBER_LITERAL, '$1"$2"'))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets this session parse objects that repeat a key; Spark has no option for a single expression."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def as_number(text: Column, to: str) -> Column:
    """``text`` as a double or int, null where it isn't a number that fits."""
    value = F.when(text.rlike(_NUMERIC_TEXT), F.trim(text).try_cast("double"))
    if to == "double":
        return value
    return F.when((value > -2.0**31 - 1) & (value < 2.0**31), value.cast("int"))
