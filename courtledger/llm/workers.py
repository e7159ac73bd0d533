"""Helpers for applying Python functions to text columns inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_CACHE_KEY_LENGTH = 64

_SLICE_BYTES = 4 << 20


def map_slices(
    text: Column,
    return_type: str,
    func_factory: Callable[[], Callable[[pa.BinaryArray], Iterable]],
) -> Column:
    """Apply a function to slices of UTF-8 encoded ``text`` values (see ``iter_slices``).

    ``func_factory`` is called once per task to create the function, which must return one value of
    ``return_type`` per text. Null texts are passed as empty bytes.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in iter_slices(batches):
            yield pa.array(list(func(texts)), arrow_type)

    return F.arrow_udf(apply, spark_type)(F.coalesce(text, F.lit("")).cast("binary"))


def map_texts(text: Column, return_type: str, func: Callable[[bytes], Any]) -> Column:
    """Like ``map_slices``, but apply ``func`` to one text at a time."""
    return map_slices(
        text,
        return_type,
        lambda: lambda texts: (func(value.as_py()) for value in texts),
    )


def iter_slices(
    batches: Iterable[pa.Array], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.BinaryArray]:
    """Yield slices of about ``slice_bytes`` bytes to bound memory, without splitting any text."""
    for texts in batches:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        ):
            yield texts[start:end].cast(pa.binary())


class BoundedCache(dict):
    """Caches ``compute(key)`` for up to ``entries`` short keys, evicting everything when full."""

    def __init__(self, compute: Callable[[bytes], Any], entries: int):
        super().__init__()
        self._compute, self._entries = compute, entries

    def __missing__(self, key: bytes) -> Any:
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._entries:
                self.clear()
            self[key] = value
        return value

    def look_up(self, keys: pa.BinaryArray, value_type: pa.DataType) -> pa.Array:
        """Return the value for each key, converting only distinct ``keys`` to Python objects."""
        encoded_keys = keys.dictionary_encode()
        values = [
            self[key] for key in encoded_keys.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(values, value_type).take(encoded_keys.indices)


def make_window_hasher(width: int, seed: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps 64-bit word hashes to the hash of every ``width``-word window."""
    coefficients = (
        np.frombuffer(np.random.default_rng([seed, width]).bytes(8 * width), np.int64)
        | 1
    )
    return lambda hashes: (
        np.correlate(hashes, coefficients) if len(hashes) >= width else hashes[:0]
    )
