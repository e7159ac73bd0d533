"""Recover the valid prefix of a corrupt JSON array, which Spark's parsers cannot do."""

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def intact_objects(text: Column) -> Column:
    """Extract the complete objects after the opening bracket as JSON strings.

    Commas and whitespace between objects are skipped; parsing stops at anything else.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    def scan(body: str) -> list[str]:
        decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=reject_constant
        )
        separator_pattern = re.compile(r"[, \t\r\n]*(?=\{)")
        objects, position = [], 1
        while separator := separator_pattern.match(body, position):
            try:
                _, position = decoder.raw_decode(body, separator.end())
            except (ValueError, RecursionError):
                break
            objects.append(body[separator.end() : position])
        return objects

    return F.pandas_udf(
        lambda bodies: bodies.map(scan, na_action="ignore"), "array<string>"
    )(text)
