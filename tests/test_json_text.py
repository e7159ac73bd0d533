"""Cross-check the JSON column expressions against Python's ``json`` parser.

The test documents are synthetic, and most are intentionally corrupted.
"""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtledger.functions import json_text
from courtledger.functions.json_salvage import intact_objects
from courtledger.plans.quality.documents import field_inventory
from courtledger.sources import schemas
from tests.feed import create_df, make_page, table

_TEXTS = [
    "id",
    "a b",
    "",
    "7",
    "true",
    "{",
    "][",
    '":5',
    'k":"',
    ":1",
    "\\",
    "é\n",
    "},{",
    "x!",
]
_INVALID = object()
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _random_json_value(draw, depth):
    kind = draw.randrange(5) if depth else 0
    if kind == 3:
        return [_random_json_value(draw, depth - 1) for _ in range(draw.randrange(3))]
    if kind == 4:
        return _random_json_object(draw, depth - 1)
    return draw.choice([None, True, False, 0, -17, 2.5, 1e30, *_TEXTS])


def _random_json_object(draw, depth):
    return {
        key: _random_json_value(draw, depth)
        for key in draw.sample(_TEXTS, draw.randrange(4))
    }


def _generate_json_documents(field):
    draw = random.Random(7)
    for _ in range(600):
        items = [
            draw.choice([_random_json_object, _random_json_object, _random_json_value])(
                draw, 2
            )
            for _ in range(draw.randrange(4))
        ]
        separators = draw.choice([(",", ":"), (", ", ": "), (" ,\n", " : ")])
        text = json.dumps({field: items} if field else items, separators=separators)
        offset = draw.randrange(len(text) + 1)
        yield text
        yield text[:offset]
        yield text[:offset] + draw.choice(",]}[{\"' 0x") + text[offset:]
        yield text[:offset] + text[offset + 1 :]


def _try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return _INVALID


def _extract_json_objects(text, field):
    value = _try_parse_json(text)
    if field:
        value = value.get(field) if isinstance(value, dict) else None
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else None
    )


def _salvage_by_brute_force(text):
    objects, remaining = [], text[1:]
    while (remaining := remaining.lstrip(", \t\r\n")).startswith("{"):
        end_offsets = (
            end
            for end in range(len(remaining) + 1)
            if _try_parse_json(remaining[:end]) is not _INVALID
        )
        if (end := next(end_offsets, None)) is None:
            break
        objects, remaining = [*objects, remaining[:end]], remaining[end:]
    return objects


def _evaluate_expression(spark, documents, build_expr):
    df = create_df(spark, "body string", [(text,) for text in documents])
    return df.select("body", build_expr(F.col("body"))).collect()


@pytest.mark.parametrize("field", [None, "data"])
def test_only_standard_json_is_valid(spark, field):
    for text, is_valid in _evaluate_expression(
        spark, _generate_json_documents(field), json_text.is_valid
    ):
        assert is_valid == (_try_parse_json(text) is not _INVALID), text


def test_rejects_nonstandard_json_syntax(spark):
    documents = [
        None,
        "",
        "NaN",
        "[Infinity]",
        "['a']",
        "{a: 1}",
        "[01]",
        "[1] // 1",
        '["\t"]',
        "1,2",
    ]
    assert not any(
        is_valid
        for _, is_valid in _evaluate_expression(spark, documents, json_text.is_valid)
    )


@pytest.mark.parametrize("field", [None, "data"])
def test_extracts_and_counts_objects_in_array(spark, field):
    def extract_items_and_count(body):
        return F.struct(
            json_text.extract_item_json(body, field), json_text.item_count(body, field)
        )

    for text, (items, count) in _evaluate_expression(
        spark, _generate_json_documents(field), extract_items_and_count
    ):
        assert (
            items and [json.loads(item) for item in items]
        ) == _extract_json_objects(text, field), text
        assert count == (None if items is None else len(items)), text


@pytest.mark.parametrize("field", [None, "data"])
def test_detects_malformed_nested_fields_and_trailing_content(spark, field):
    items = '[{"id":1,"game":{"id":2},"pts":"7","player":{"last_name":"a"}},{"id":3,"reb":2.5}]'
    valid_json = f'{{"data":{items}}}' if field else items
    documents = [
        valid_json + suffix
        for suffix in (',"x":1', '},"x":{"y":1', "}}", ',"":[]', " ")
    ]
    for offset in range(len(valid_json)):
        documents += [
            valid_json[:offset] + char + valid_json[offset + skip :]
            for char in ',]}[{":0'
            for skip in (0, 1)
        ]

    def parse_items(body):
        return json_text.items(body, schemas.STAT_LINE, field)

    for text, actual in _evaluate_expression(spark, documents, parse_items):
        expected = _extract_json_objects(text, field)
        assert (actual and len(actual)) == (expected and len(expected)), text


def test_salvage_recovers_objects_before_corruption(spark):
    documents = [
        text for text in _generate_json_documents(None) if text.startswith("[")
    ]
    for text, actual in _evaluate_expression(spark, documents, intact_objects):
        assert actual == _salvage_by_brute_force(text), text


def test_field_inventory_covers_two_nesting_levels(spark):
    duplicate_keys_json = (
        '{"data": [{"a": 1, "a": {"b": "x", "b": null}}, {"a": {"c": 1}, "a": "2"}]}'
    )
    documents = [*_generate_json_documents("data"), duplicate_keys_json]
    expected = Counter()
    for item in (
        item for text in documents for item in _extract_json_objects(text, "data") or ()
    ):
        fields = list(item.items())
        for key, value in item.items():
            if isinstance(value, dict):
                fields += [
                    (f"{key}.{nested_key}", nested_value)
                    for nested_key, nested_value in value.items()
                ]
        expected.update({(name, _TYPE_NAMES[type(value)]) for name, value in fields})

    pages_df = table(
        spark,
        "stat_pages",
        [make_page(i, body=text) for i, text in enumerate(documents)],
    )
    result_df = field_inventory(pages_df.withColumn("source", F.lit("stat_pages")))
    assert {
        (row.field, row.json_type): row["items"] for row in result_df.collect()
    } == expected
