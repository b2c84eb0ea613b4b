"""What Spark cannot do with JSON texts, in Arrow batches: spell them, compare them, and read extreme ones.

VARIANT values cannot be compared, ``to_json`` prints 1.0 as 1 and 1e2 as 100.0, and the JVM's parser
limits depth and length and rounds long numbers.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Collection
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    from_json,
    lit,
    map_concat,
    to_variant_object,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wakeline.functions.exact_json import Number, read, write

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGE_KINDS = ("added", "removed", "changed", "unchanged")

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Number: "number",
    bool: "boolean",
    type(None): "null",
}
_PLACEHOLDERS = {dict: {}, list: [], Number: 0}
_MAX_VARIANT_BYTES = 127 << 20


def canonical_payloads(envelope_text: Column | str, *, exact: bool = True) -> Column:
    """A struct of ``payload_json`` and ``payload_before_json`` for the text of a valid envelope; null for null.

    Keys are sorted by code point at every depth, one space follows each comma and colon, non-ASCII
    stays unescaped, integers stay integers, and other numbers take the shortest spelling of their
    double. A number that this would change keeps its digits; unless ``exact``, only one that would overflow does.
    """
    spell = Number.without_loss if exact else Number.as_double

    def as_float(sent: str) -> float:
        if repr(value := float(sent)) != sent and repr(value) != spell(Number(sent)):
            raise ValueError(sent)
        return value

    def spell_payloads(envelopes: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_float=as_float)
        encoder = json.JSONEncoder(
            ensure_ascii=False, sort_keys=True, check_circular=False
        )

        def images(
            envelope: dict, to_text: Callable[[dict], bytes]
        ) -> tuple[bytes, bytes | None]:
            before = envelope.get("payload_before")
            return to_text(envelope.get("payload", {})), (
                None if before is None else to_text(before)
            )

        def spelled(text: str) -> tuple[bytes, bytes | None]:
            try:
                return images(
                    decoder.decode(text), lambda image: encoder.encode(image).encode()
                )
            except (ValueError, RecursionError):
                return images(read(text), partial(write, spell=spell))

        columns = pa.struct(
            {"payload_json": pa.string(), "payload_before_json": pa.string()}
        )
        return pa.array(
            [text and spelled(text) for text in envelopes.to_pylist()], columns
        )

    return arrow_udf(spell_payloads, "payload_json string, payload_before_json string")(
        envelope_text
    )


def outline(
    text: Column, keys: Collection[str], numbers_as_text: Collection[str], seal: str
) -> Column:
    """A VARIANT array of a stand-in for a JSON text of any depth and length, and ``seal``; null if it is not JSON.

    Of an object it has only the ``keys``, with objects and arrays emptied. Numbers become zero, or
    under the keys in ``numbers_as_text`` a string of their plain decimals.
    """

    def outline_json(value: object) -> tuple[dict[str, bytes], str] | None:
        if not isinstance(value, dict):
            return {}, "0"
        strings, others = {}, {}
        for key in value.keys() & keys:
            if (
                isinstance(value[key], str)
                or isinstance(value[key], Number)
                and key in numbers_as_text
            ):
                strings[key] = _as_text(value[key])
            else:
                others[key] = _PLACEHOLDERS.get(type(value[key]), value[key])
        return (
            (strings, json.dumps(others))
            if sum(map(len, strings.values())) < _MAX_VARIANT_BYTES
            else None
        )

    parts = _apply_json_udf(
        outline_json, "strings map<string,string>, others string", text
    )
    others = from_json(parts["others"], "variant")
    both = map_concat(
        parts["strings"].cast("map<string,variant>"),
        others.try_cast("map<string,variant>"),
    )
    sealed = array(coalesce(to_variant_object(both), others), lit(seal).cast("variant"))
    return when(parts.isNotNull(), to_variant_object(sealed))


def members(text: Column | str) -> Column:
    """The top-level ``key``, ``type`` and ``text`` of each member of a JSON object; null for any other text.

    The text is a string's content, a number in plain decimals, or the JSON of any other value but null.
    """

    def list_members(value: object) -> list[tuple] | None:
        if not isinstance(value, dict):
            return None
        return [
            (
                key.encode(errors="backslashreplace"),
                _JSON_TYPE_NAMES[type(it)],
                _as_text(it),
            )
            for key, it in value.items()
        ]

    return _apply_json_udf(
        list_members, "array<struct<key: string, type: string, text: string>>", text
    )


def extract_element_fields(
    text: Column | str, array_key: str, keys: list[str]
) -> Column:
    """For each element of the array under a top-level key, a struct with the text of its scalars under ``keys``."""

    def scalar(element: object, key: str) -> bytes | None:
        value = element.get(key) if isinstance(element, dict) else None
        return None if isinstance(value, dict | list) else _as_text(value)

    def list_elements(value: object) -> list[tuple] | None:
        elements = value.get(array_key) if isinstance(value, dict) else None
        return (
            [tuple(scalar(one, key) for key in keys) for one in elements]
            if isinstance(elements, list)
            else None
        )

    return _apply_json_udf(
        list_elements,
        f"array<struct<{', '.join(f'{key}: string' for key in keys)}>>",
        text,
    )


def merge_json_objects(base: Column | str, overlay: Column | str) -> Column:
    """One JSON object with the members of another put over it, in the raw table's spelling; null unless both are."""

    def overlay_members(under: object, over: object) -> bytes | None:
        return (
            write(under | over, Number.without_loss)
            if isinstance(under, dict) and isinstance(over, dict)
            else None
        )

    return _apply_json_udf(overlay_members, "string", base, overlay)


def json_digest(text: Column | str) -> Column:
    """A digest that is equal for equal JSON values; null if the text is not JSON.

    Numbers count by value, arrays in order, and objects whatever the order of their keys.
    """

    def digest_value(value: object) -> bytes:
        return hashlib.sha256(write(value, Number.by_value)).digest()

    return _apply_json_udf(digest_value, "binary", text)


def diff_json_fields(before: Column | str, after: Column | str) -> Column:
    """A map from each top-level key of two JSON objects to one of the ``CHANGE_KINDS``.

    Values compare as in ``value_digest``. The map is null unless both texts are objects.
    """
    return _apply_json_udf(_compare_members, "map<string,string>", before, after)


def _compare_members(before: object, after: object) -> dict[bytes, str] | None:
    if not (isinstance(before, dict) and isinstance(after, dict)):
        return None
    kinds = dict.fromkeys(before, "removed") | dict.fromkeys(after, "added")
    for key in before.keys() & after.keys():
        is_same = write(before[key], Number.by_value) == write(
            after[key], Number.by_value
        )
        kinds[key] = "unchanged" if is_same else "changed"
    return {key.encode(errors="backslashreplace"): kind for key, kind in kinds.items()}


def _as_text(value: object) -> bytes | None:
    """As in the JVM, a lone surrogate in a string becomes a question mark."""
    if isinstance(value, str | Number):
        return (value if isinstance(value, str) else value.by_value()).encode(
            errors="replace"
        )
    return None if value is None else write(value, Number.without_loss)


def _apply_json_udf(
    function: Callable[..., object], result: str, *texts: Column | str
) -> Column:
    """Call ``function`` with the values of each row's texts; null where one is null or not JSON."""
    result_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(result_type)

    def of_row(*row: str | None) -> object:
        try:
            values = None if None in row else [read(text) for text in row]
        except ValueError:
            return None
        return values and function(*values)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(of_row, *(column.to_pylist() for column in columns))), arrow_type
        )

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)(*texts)
