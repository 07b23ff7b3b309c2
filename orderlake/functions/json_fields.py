"""Case-insensitive field access for order JSON documents.

Order files spell some keys differently (``customerID`` next to ``customerId``). Spark's
JSON reader matches a declared schema by exact name and silently reads null for another
spelling, so documents are first parsed into string maps, whose keys are then matched
ignoring case. Nested objects and arrays come back as their JSON text and are parsed
the same way one level down. Numbers come back as their text, so quoted and bare
numbers type alike. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: JSON as its standard has it; Spark also reads these by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column) -> Column:
    """JSON object text to map<string,string>; null when the text is not exactly one JSON object.

    Spark stops reading at the end of the first value. So the text is read as the first of two
    elements, and the second, which names a hash of the text, has to come back right after it. A text
    cannot hold its own hash, so none can close the array itself.
    """
    mark = F.xxhash64(text).cast("string")
    both = F.concat(F.lit("["), text, F.lit(',{"end":"'), mark, F.lit('"}]'))
    values = F.from_json(both, "array<map<string,string>>", _STRICT)
    complete = (F.size(values) == 2) & (F.get(values, 1)["end"] == mark)
    return F.when(complete, F.get(values, 0))


def parse_object_array(text: Column) -> Column:
    """JSON array text to array<map<string,string>>, null when it is not an array.

    Elements are parsed one by one, so one that is not an object is null and the others stay.
    """
    return F.transform(F.from_json(text, "array<string>", _STRICT), parse_object)


def field(obj: Column, key: str) -> Column:
    """Value of ``key`` in a parsed object, matching the key ignoring case.

    The first matching entry wins; an absent key gives null.
    """
    wanted = key.lower()
    matches = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(wanted))
    return F.get(matches, 0)["value"]
