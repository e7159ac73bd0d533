"""Strict parsing of the feed's JSON documents, using only built-in expressions.

A document stores its items in one array: the top-level value of a landed file, or the ``data``
field of a response page. Spark's JSON parser is not sufficient on its own. It ignores trailing
content after the first value, accepts a single object as an array, and rejects an entire array if
one element is not an object. It also converts numbers through a double when reading them as
strings. The expressions in this module work around these limitations.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from courtledger.functions.expressions import let

_CORRUPT_RECORD_COLUMN = "_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_WHITESPACE = r"[ \t\r\n]*+"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_KEY_OR_STRING = rf'("{_REST_OF_STRING}{_WHITESPACE}:)|("){_REST_OF_STRING}'
# A quote between a word character and a colon can only be the end of a key.
_PLAIN_VALUE = rf'":(?<=\w":){_WHITESPACE}(?:("){_REST_OF_STRING}|[0-9-][0-9.eE+-]*+)'

# The parser preserves integers verbatim, but not decimals or negative zero.
_DECIMAL_START = r"(?:-?[0-9]++[.eE]|-0)"
_NON_DECIMAL_TOKEN = rf'[^"0-9-]++|"{_REST_OF_STRING}|(?!{_DECIMAL_START})-?[0-9]++'
_NEXT_DECIMAL = rf"\G((?:{_NON_DECIMAL_TOKEN})*+)([0-9-][0-9.eE+-]*+)"

# A random sentinel, so document content cannot collide with the markers and wrappers added here.
_DECIMAL_MARKER = f"mark{uuid.uuid4().hex}"

_PLACEHOLDER_SCHEMA = StructType().add("id", LongType())


def parse(text: Column | str, data_type: DataType | str) -> Column:
    """Parse ``text`` as ``data_type``; a type mismatch nulls only the affected field."""
    return F.from_json(text, data_type, _STRICT_JSON_OPTIONS)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE}\z")


def is_valid(text: Column) -> Column:
    """Check whether ``text`` consists of exactly one standard JSON value.

    The text is parsed as the first element of a two-element array, with its own hash as a trailing
    sentinel. The parser only reaches the sentinel if the value is complete and has no extra content.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = parse(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))


def items(document: Column, schema: StructType, field: str | None = None) -> Column:
    """Parse the objects in a document's item array with ``schema``; null if there is no array.

    ``field`` names the array inside a top-level object; if omitted, the document is the array.
    Numbers read into string fields are preserved verbatim.

    The document is parsed as the first value of a two-entry map. If the parser reaches the second
    key without reporting a corrupt record, the document is valid and needs no second parse.
    """

    def any_string_matches(
        records: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.exists(
            records,
            lambda item: F.exists(
                F.array(F.lit(""), *_get_string_fields(item, schema)), predicate
            ),
        )

    def validate_and_unwrap(wrapper: Column) -> Column:
        has_both_keys = F.map_keys(wrapper[_DECIMAL_MARKER]).eqNullSafe(
            F.lit(["", _DECIMAL_MARKER])
        )
        is_clean_parse = has_both_keys & wrapper[_CORRUPT_RECORD_COLUMN].isNull()
        value = F.get(F.map_values(wrapper[_DECIMAL_MARKER]), 0)
        fast_path_items = value if field is None else value[field]
        has_zero = any_string_matches(fast_path_items, lambda text: text == "0")
        may_have_lost_sign = has_zero & document.rlike(f":{_WHITESPACE}-0")
        is_lossy = any_string_matches(fast_path_items, _is_double) | may_have_lost_sign
        fallback = F.when(fast_path_items.isNull() | is_lossy, slow_path_items)
        parsed_items = fallback.otherwise(F.array_compact(fast_path_items))
        return F.when(is_clean_parse | is_valid(document), parsed_items)

    def parse_losslessly(marked_json: Column) -> Column:
        variants = F.array(
            _restore_decimals(marked_json),
            F.replace(marked_json, F.lit(_DECIMAL_MARKER)),
        )
        parsed_variants = F.transform(variants, lambda text: parse(text, schema))
        return let(
            parsed_variants,
            lambda pair: _replace_string_fields(pair[0], pair[1], schema),
        )

    slow_path_items = F.transform(
        _extract_objects_with_marked_decimals(document, field), parse_losslessly
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_DECIMAL_MARKER}":{{"":'),
        document,
        F.lit(f',"{_DECIMAL_MARKER}":null}}}}'),
    )
    wrapper_schema = StructType().add(
        _DECIMAL_MARKER, MapType(StringType(), _build_document_schema(schema, field))
    )
    return let(
        parse(wrapped_json, wrapper_schema.add(_CORRUPT_RECORD_COLUMN, StringType())),
        validate_and_unwrap,
    )


def extract_item_json(document: Column, field: str | None = None) -> Column:
    """Like ``items``, but return single-line JSON strings that preserve all fields and digits."""

    def preserve_decimals(json_items: Column) -> Column:
        may_be_lossy = F.exists(json_items, _may_contain_double) | document.contains(
            "-0"
        )
        return F.when(may_be_lossy & _has_decimal(document), lossless_items).otherwise(
            json_items
        )

    lossless_items = F.transform(
        _extract_objects_with_marked_decimals(document, field), _restore_decimals
    )
    return F.when(
        is_valid(document),
        let(_extract_object_json(document, field), preserve_decimals),
    )


def item_count(document: Column, field: str | None = None) -> Column:
    """Count the objects in a document's item array; null if there is no array."""
    return F.array_size(items(document, _PLACEHOLDER_SCHEMA, field))


def extract_item_shapes(document: Column, field: str | None = None) -> Column:
    """Like ``extract_item_json``, but mask nearly all string and numeric field values with zeros.

    Keys and value types are preserved, so a feed's items reduce to a few distinct strings.
    """
    shape = F.regexp_replace(document, _PLAIN_VALUE, r'":$1\0$1')
    masked = F.when(
        _may_contain_object_like_string(document), mask_string_values(shape)
    ).otherwise(shape)
    return F.when(
        is_valid(document),
        F.filter(_parse_item_array(masked, StringType(), field), _is_object),
    )


def mask_string_values(text: Column) -> Column:
    """Replace every string value in the JSON ``text`` with an empty string, preserving keys."""
    return F.regexp_replace(text, _KEY_OR_STRING, "$1$2$2")


def type_name(value: Column) -> Column:
    """Infer the JSON type of a value read as a string from ``mask_string_values`` output."""
    return (
        F.when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(_is_object(value), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )


def object_entries(text: Column) -> Column:
    """Parse an object into ``key``/``value`` strings, keeping the last entry for duplicate keys."""
    return F.aggregate(
        F.map_entries(parse(text, "map<string, string>")),
        F.array().cast("array<struct<key: string, value: string>>"),
        lambda acc, new: F.array_append(
            F.filter(acc, lambda old: old["key"] != new["key"]), new
        ),
    )


def merge_objects(text: Column, other: Column) -> Column:
    """Append the fields of the non-empty JSON object ``other`` to the JSON object ``text``."""
    comma = F.when(text.rlike(rf"\A\{{{_WHITESPACE}\}}"), "").otherwise(",")
    return F.concat(F.left(text, F.length(text) - 1), comma, F.substr(other, F.lit(2)))


def _build_document_schema(element_type: DataType, field: str | None) -> DataType:
    return (
        ArrayType(element_type)
        if field is None
        else StructType().add(field, ArrayType(element_type))
    )


def _parse_item_array(
    document: Column, element_type: DataType, field: str | None
) -> Column:
    parsed = parse(document, _build_document_schema(element_type, field))
    if field is None:
        return F.when(document.rlike(rf"\A{_WHITESPACE}\["), parsed)
    return F.when(document.rlike(rf"\A{_WHITESPACE}\{{"), parsed[field])


def _get_string_fields(item: Column, data_type: DataType) -> list[Column]:
    if not isinstance(data_type, StructType):
        return [item] if isinstance(data_type, StringType) else []
    return [
        text
        for field in data_type
        for text in _get_string_fields(item[field.name], field.dataType)
    ]


def _replace_string_fields(item: Column, other: Column, data_type: DataType) -> Column:
    """Recursively replace the string fields of ``item`` with those of ``other``."""
    if not isinstance(data_type, StructType):
        return other if isinstance(data_type, StringType) else item
    fields = [
        _replace_string_fields(
            item[field.name], other[field.name], field.dataType
        ).alias(field.name)
        for field in data_type
    ]
    return F.when(item.isNotNull(), F.struct(*fields))


def _may_contain_double(text: Column) -> Column:
    """Cheaply pre-check parser output for doubles, so most values can skip the regex."""
    return text.contains(".") | text.contains("Infinity")


def _is_double(text: Column) -> Column:
    return _may_contain_double(text) & text.rlike(
        r"\A-?(?:[0-9]++\.[0-9E-]++|Infinity)\z"
    )


def _has_decimal(document: Column) -> Column:
    return document.rlike(rf"[:,\[]{_WHITESPACE}{_DECIMAL_START}")


def _extract_objects_with_marked_decimals(
    valid_json: Column, field: str | None
) -> Column:
    """Extract items as JSON strings, with each decimal quoted and prefixed with the marker."""
    marked_json = F.regexp_replace(
        valid_json, _NEXT_DECIMAL, f'$1"{_DECIMAL_MARKER}$2"'
    )
    return let(marked_json, lambda document: _extract_object_json(document, field))


def _restore_decimals(marked_json: Column) -> Column:
    return F.regexp_replace(marked_json, f'"{_DECIMAL_MARKER}([^"]*+)"', "$1")


def _extract_object_json(document: Column, field: str | None) -> Column:
    elements = _parse_item_array(document, StringType(), field)
    masked_elements = _parse_item_array(
        mask_string_values(document), StringType(), field
    )
    objects = F.zip_with(
        elements, masked_elements, lambda text, masked: F.when(_is_object(masked), text)
    )
    return F.filter(
        F.when(_may_contain_object_like_string(document), objects).otherwise(elements),
        _is_object,
    )


def _may_contain_object_like_string(document: Column) -> Column:
    """Check for strings that may start with a brace, which look like objects once unquoted."""
    return document.contains('"{') | document.contains(r'"\u007')


def _is_object(text: Column) -> Column:
    return text.startswith("{")
