"""JSON held in text columns: a strict test, and values as they are written.

``from_json`` ignores whatever follows the first JSON value and rewrites
numbers (``10.50`` becomes ``10.5``).  Captured bodies need neither: a body with
text after its JSON is damaged, and house numbers or codes must keep their
spelling.  So a text is tested as a whole, and its numbers pass through
``from_json`` as marked strings whose marks ``as_written`` takes off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeflow.functions import columns as C

# A private-use character: JSON writers never escape it, so it also survives inside nested values.
_MARK = ""

# What lies before the next number outside of strings, and that number.
_NEXT_NUMBER = r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def json_readable(text: Column) -> Column:
    """True when the text is one complete JSON object or array and nothing else.

    The text must be the only element of an array and the only value of an
    object: whatever follows the first value breaks one of the two.
    """
    t = C.utrim(text)
    only_element = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    only_value = F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    return F.coalesce((t.startswith("{") | t.startswith("[")) & only_element & only_value, F.lit(False))


def parse_marked(text: Column, schema: str) -> Column:
    """``from_json`` of a readable text, with every number as a marked string."""
    return F.from_json(F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"'), schema)


def read_json(text: Column, schema: str) -> Column:
    """The parsed text, null unless it is readable; take its strings through ``as_written``."""
    return F.when(json_readable(text), parse_marked(text, schema))


def as_written(value: Column) -> Column:
    """A parsed value as text, numbers in their own spelling."""
    return F.regexp_replace(value, f'"?{_MARK}([^{_MARK}]*){_MARK}"?', "$1")


def text_maps(objects: Column) -> Column:
    """Parsed objects as maps of each key to its value as text."""
    return F.transform(objects, lambda m: F.transform_values(m, lambda _, v: as_written(v)))
