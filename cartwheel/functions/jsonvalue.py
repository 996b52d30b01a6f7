"""Reading loosely typed JSON request bodies with Spark's JSON functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITIVE = r"^[1-9][0-9]*\z"
_STRICT = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "malformed"}


def read_object(json_text: Column, fields: str) -> Column:
    """``fields`` of the object that the text starts with, all read at once.

    ``malformed`` is set if the object is broken or its members have other types.
    ``is_plain`` tells whether nothing else has to be checked.
    """
    return F.from_json(json_text, f"{fields}, malformed string", _STRICT)


def is_plain(json_text: Column, read: Column, objects: Column, keys: Sequence[str], each: Column) -> Column:
    """True when the text is surely one value, made of ``objects`` objects, with each of ``keys`` ``each`` times.

    ``read`` is what ``read_object`` gave. Every brace then belongs to an
    object and the last one ends the text, so nothing follows the value. False
    also for some good texts, such as those with escapes or braces in strings.
    """
    def holds(part: str, times: Column) -> Column:
        rest = F.octet_length(F.replace(json_text, F.lit(part), F.lit("")))
        return F.octet_length(json_text) - rest == times * len(part)

    plain = read.isNotNull() & read["malformed"].isNull() & F.rtrim(json_text).endswith("}")
    plain = plain & holds("{", objects) & holds("}", objects) & ~F.contains(json_text, F.lit("\\"))
    for key in keys:
        plain = plain & holds(f'"{key}"', each)
    return F.coalesce(plain, F.lit(False))


def is_whole(json_text: Column) -> Column:
    """True when the text is one JSON value and nothing else.

    Spark's JSON functions stop after the first value. As the only element of
    an array the text cannot hold a further value, and as an object's member
    it cannot be followed by anything but a further member.
    """
    alone = F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"b":'), json_text, F.lit("}"))).isNotNull()
    return F.coalesce(alone & member, F.lit(False))


def has_key(json_text: Column, key: str) -> Column:
    """True when the text is a JSON object holding ``key`` (even as null).

    False for malformed text, null, or any JSON value that is not an object.
    """
    keys = F.json_object_keys(json_text)
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False)) & is_whole(json_text)


def member_text(json_text: Column, key: str) -> Column:
    """Text of member ``key``: a string's content, a number's digits; null for null."""
    return F.get_json_object(json_text, f"$.{key}")


def positive_integer(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` when it is wholly ``[1-9][0-9]*`` and fits; else null."""
    return F.when(text.rlike(_POSITIVE), text.try_cast(type_name))
