"""Text and JSON helpers.

JSON documents are parsed with ``from_json``. Its parser re-renders numbers,
objects and arrays (``9.40`` comes back as ``9.4``, ``[1.50, 2]`` as
``[1.5,2]``), but attribute values must keep the text they were written with.
``keep_value_text`` therefore turns every number, object or array that is the
value of a ``"value"`` member into a JSON string before parsing, so the
parsed value is the written text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare JSON number right after a "value" key that is not itself inside a
# string (the key's opening quote is not escaped), followed by the end of
# the member. The pattern starts with the literal key, outside of any group, so the
# matcher skips ahead to each occurrence of it; the escape test looks back from there.
_BARE_VALUE_NUMBER = (
    r'"value"(?<!\\"value")(\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    r"(?=\s*[,}\]])"
)

# An object or array right after such a key, with up to NESTING levels inside. Deeper ones
# are found by counting brackets, which is slower.
NESTING = 12
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_inside = rf'(?:[^"\[\]{{}}]++|{_STRING})*+'
for _ in range(NESTING):
    _inside = rf'(?:[^"\[\]{{}}]++|{_STRING}|[\[{{]{_inside}[\]}}])*+'
_NESTED_KEY = r'"value"(?<!\\"value")\s*:\s*[\[{]'
_NESTED_VALUE = r'(?s)("value"(?<!\\"value")\s*:\s*)' + rf"([\[{{]{_inside}[\]}}])"
# Strings, single brackets, and what lies between them.
_PARTS = r"""(?s)"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++|\""""
# JSON allows no bare control character, so none can be part of a valid body.
_CUT = "\x01"


def keep_number_text(body: Column) -> Column:
    """Quote bare numeric ``"value"`` members so parsing keeps their text."""
    return F.regexp_replace(body, _BARE_VALUE_NUMBER, '"value"$1"$2"')


def keep_value_text(body: Column) -> Column:
    """Turn ``"value"`` members that are not strings into strings of their written text.

    ``true``, ``false`` and ``null`` stay.
    """
    marked = F.regexp_replace(body, _NESTED_VALUE, f"$1{_CUT}$2{_CUT}")
    # A key that still has its bracket right behind it holds a deeper value, or lies in another one.
    marked = F.when(marked.rlike(_NESTED_KEY), _mark_by_depth(body)).otherwise(marked)
    parts = F.split(marked, _CUT)
    joined = F.array_join(
        F.transform(parts, lambda p, i: F.when(i % 2 == 1, _quoted(p)).otherwise(keep_number_text(p))), ""
    )
    nested = body.rlike(_NESTED_KEY) & ~F.contains(body, F.lit(_CUT))
    return F.when(nested, joined).otherwise(keep_number_text(body))


def _mark_by_depth(body: Column) -> Column:
    """``body`` with a ``_CUT`` before and after each object or array that is a value.

    Walks through the parts of the text. ``after`` is 1 behind a "value" string and 2 behind
    its colon; ``depth`` counts the open brackets of the value that the walk is in.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"), F.lit(0).alias("after"))

    def step(state: Column, part: Column) -> Column:
        opens, closes = part.isin("{", "["), part.isin("}", "]")
        inside = state["depth"] > 0
        begins = ~inside & opens & (state["after"] == 2)
        depth = (
            F.when(begins, 1).when(inside & opens, state["depth"] + 1).when(inside & closes, state["depth"] - 1)
        ).otherwise(state["depth"])
        ends = inside & (depth == 0)
        after = F.when(inside, 0).when(part == '"value"', 1).when((state["after"] == 1) & part.rlike(r"^\s*:\s*$"), 2)
        before, behind = (F.when(here, F.lit(_CUT)).otherwise(F.lit("")) for here in (begins, ends))
        return F.struct(
            F.concat(state["text"], before, part, behind).alias("text"),
            depth.alias("depth"),
            after.otherwise(0).alias("after"),
        )

    return F.aggregate(F.regexp_extract_all(body, F.lit(_PARTS), 0), start, step)["text"]


def _quoted(text: Column) -> Column:
    """``text`` as a JSON string."""
    for char, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.concat(F.lit('"'), text, F.lit('"'))


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space, newlines and tabs included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_json_object_text(col: Column) -> Column:
    """True when a member's raw text is a JSON object."""
    return F.startswith(col, F.lit("{"))


ATTRIBUTE_SCHEMA = "struct<type:string,value:string>"


def parse_attribute(raw: Column) -> Column:
    """Parse an attribute object's raw text into ``struct(type, value)``.

    Returns null when the member is not a JSON object, so plain members of an
    entity are not attributes.
    """
    return F.when(is_json_object_text(raw), F.from_json(raw, ATTRIBUTE_SCHEMA))


def parse_named_attribute(name: Column, raw: Column) -> Column:
    """Parse the raw text of the attribute ``name``, which is a JSON object.

    An attribute may itself be called ``value``. Its whole object was kept as
    written then, so the value in it is yet to be kept.
    """
    return F.from_json(F.when(name == "value", keep_value_text(raw)).otherwise(raw), ATTRIBUTE_SCHEMA)
