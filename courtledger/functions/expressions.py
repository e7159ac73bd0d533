"""Helpers that reduce the planning and evaluation cost of large expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark's subexpression elimination does not apply inside lambdas or across conditional branches,
    so ``value`` would otherwise be recomputed for every reference and every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: list, data_type: str) -> Column:
    """Encode a large or nested list as a single literal; ``lit`` would create one per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
