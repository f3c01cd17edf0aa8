"""Log bodies: open JSON objects sent by the app.

A value has a body when the whole text is exactly one JSON object. The test and the reading
of fields are one strict pass. Only stamping, which rewrites the object, parses it into a
VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"

# Reject reasons of raw logs, in the order they are checked.
REASON_NULL = "null"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"
REASON_NO_MID = "no_mid"


_END = "_end"

# Numbers with a fraction or exponent, which the JSON reader would print anew (1.50 as 1.5). The second
# pattern passes over whole strings, so that it only finds numbers that are the value of a key.
_INEXACT = r":\s*+-?[0-9]++[.eE]"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER_OF_KEY = rf'\G((?:[^"]++|{_STRING}(?!\s*+:\s*+-?[0-9]))*+{_STRING}\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])'


def exact_numbers(value: Column) -> Column:
    """The body with its keys' numbers as strings, where the JSON reader would change their text."""
    return F.when(value.rlike(_INEXACT), F.regexp_replace(value, _NUMBER_OF_KEY, '$1"$2"')).otherwise(value)


def body_fields(value: Column, names: list[str]) -> Column:
    """An array with one struct of the named keys when the text is one JSON object, else empty.

    The text is read once, as the first element of an array that ends in a mark of our own:
    text behind the object, a second object or a bracket too many moves or hides the mark.
    The mark is told by its place, so a body may hold a key of the same name.
    A string comes as is, another value as its JSON text, a missing key or null as null.
    """
    fields = ", ".join(f"`{n}`: string" for n in [*names, _END])
    whole = F.from_json(F.concat(F.lit("["), exact_numbers(value), F.lit(f',{{"{_END}":"1"}}]')), f"array<struct<{fields}>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = F.filter(F.array(whole), lambda a: (F.size(a) == 2) & (F.element_at(a, 2)[_END] == "1"))
    return F.filter(F.flatten(F.transform(alone, lambda a: F.slice(a, 1, 1))), lambda x: x.isNotNull())


def is_json(value: Column) -> Column:
    """True when the text is one valid JSON value of any kind."""
    whole = F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]"))).cast("array<variant>")
    return F.coalesce(F.size(whole) == 2, F.lit(False))


def topic_from_type(type_text: Column) -> Column:
    """startup when the key type holds exactly the string "startup", else event."""
    is_startup = F.coalesce(type_text == F.lit(STARTUP_TOPIC), F.lit(False))
    return F.when(is_startup, F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def reject_reason(value: Column, fields: Column) -> Column:
    """Why a raw log cannot be used, or null when it can; fields are its body_fields with mid.

    Uses the same body test as parsing, so rejects and parsed rows split every log.
    """
    return (F.when(value.isNull(), F.lit(REASON_NULL))
            .when(F.size(fields) == 1, F.when(fields[0]["mid"].isNull(), F.lit(REASON_NO_MID)))
            .when(is_json(value), F.lit(REASON_NOT_OBJECT))
            .otherwise(F.lit(REASON_NOT_JSON)))


def stamp_ts(parsed: Column, ts_ms: Column) -> Column:
    """The body as JSON text with key ts set to the number ts_ms.

    Every other key keeps its value, type and nesting; a client ts of any type is replaced.
    """
    kept = F.map_filter(parsed.cast("map<string,variant>"), lambda k, v: k != F.lit("ts"))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), ts_ms.cast("variant"))))
