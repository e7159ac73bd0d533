"""Convert text to a template by replacing numbers, names and units with typed placeholders.

Each token is encoded as a 64-bit hash of its case-folded letters or digits. The low bits store the
token kind and whether punctuation follows. A name is a capitalised word that is not in the word
lists. Consecutive tokens of the same kind with no punctuation between them, such as "Mary Ann" or
"twenty five", fill a single slot.
"""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from courtledger.llm.workers import BoundedCache, iter_slices

LITERAL, NUMBER, NAME, UNIT = range(4)
_KIND = 0b011
_BEFORE_PUNCTUATION = 0b100
_FLAG_BITS = 3

# English word lists: numbers, units of measure and currency, and common sentence starters.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
UNIT_WORDS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
    inches foot feet ft yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml
    milliliter millilitre liter litre cup pint quart gallon second sec minute min hour hr day week
    month year mph kph acre hectare celsius fahrenheit kelvin degree ° volt watt joule calorie
    dollar cent euro yen rupee usd eur gbp $ € £ ¥ percent %""".split()
)
COMMON_WORDS = frozenset(
    """a about after all also an and another answer any are as assume at because before both but by
    calculate can choose compute consider describe determine did do does during each every example
    exercise explain finally find first for from given he her his how however i if in is it its last
    later let meanwhile my next no not now of on or our problem question she since so solve some
    suppose that the their then there these they this those to today was we were what when where
    which while who why will with write yes yesterday you your""".split()
)

# Japanese and Chinese are written without spaces, so each of their characters is a token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
# A symbol counts as a unit only when adjacent to a number; otherwise it is punctuation.
_UNIT_SYMBOL = "[$€£¥%°]"
_TOKEN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,]\d+)*|[{_CJK_RANGES}]|{_UNIT_SYMBOL}(?=\d)|(?<=\d){_UNIT_SYMBOL}"
)

_WORD_CACHE_SIZE = 1 << 19
# Splitting texts into words uses over ten times their size in memory, so encode in small batches.
_ENCODE_BATCH_BYTES = 1 << 20


class Template(NamedTuple):
    """A text's token ``codes``, with each slot replaced by its kind, and the slots' ``values``.

    The two low bits of a value store its kind. Literal tokens have the value 0.
    """

    codes: np.ndarray
    values: np.ndarray


class TokenEncoder:
    """Encodes texts as arrays of token codes, caching the result for each word."""

    def __init__(self):
        self._words = BoundedCache(_encode_to_bytes, _WORD_CACHE_SIZE)

    def __call__(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        for batch in iter_slices([texts], _ENCODE_BATCH_BYTES):
            yield from self._coded(batch)

    def _coded(self, texts: pa.BinaryArray) -> Iterator[np.ndarray]:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        encoded_words = self._words.look_up(
            words.flatten().view(pa.binary()), pa.large_binary()
        )
        separator = pa.scalar(b"", pa.large_binary())
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, encoded_words), separator
        )
        return (np.frombuffer(codes.as_py(), "<i8") for codes in encoded_texts)


def strip_flags(codes: np.ndarray) -> np.ndarray:
    """Drop the flag bits, leaving hashes that are insensitive to case and punctuation."""
    return codes >> _FLAG_BITS


def build_template(codes: np.ndarray) -> Template:
    """Build a template from a text's token ``codes``."""
    kinds = codes & _KIND
    is_start = kinds == LITERAL
    is_start[1:] |= kinds[1:] != codes[:-1] & (_KIND | _BEFORE_PUNCTUATION)
    is_start[:1] = True
    starts = np.flatnonzero(is_start)
    hashes, kinds = strip_flags(codes), kinds[starts]
    # Identify a name by its last word, since a title or heading may precede only one occurrence.
    slot_hashes = np.where(
        kinds == NAME, hashes[np.roll(is_start, -1)], np.add.reduceat(hashes, starts)
    )
    return Template(
        np.where(kinds, kinds, slot_hashes),
        np.where(kinds, slot_hashes << 2 | kinds, 0),
    )


def _encode_to_bytes(data: bytes) -> bytes:
    word = unicodedata.normalize("NFKC", data.decode(errors="replace"))
    codes = [_encode_token(token) for token in _TOKEN.findall(word)]
    if codes and not word[-1].isalnum():
        codes[-1] |= _BEFORE_PUNCTUATION
    return b"".join([code.to_bytes(8, "little") for code in codes])


def _encode_token(token: str) -> int:
    normalized = token.casefold()
    if normalized[0].isdigit() or normalized in NUMBER_WORDS:
        kind = NUMBER
    elif normalized in UNIT_WORDS or normalized.removesuffix("s") in UNIT_WORDS:
        kind = UNIT
        normalized = normalized.removesuffix("s")
    elif token[0].isupper() and not token.isupper() and normalized not in COMMON_WORDS:
        kind = NAME
    else:
        kind = LITERAL
    return xxh3_64_intdigest(normalized.encode()) >> _FLAG_BITS << _FLAG_BITS | kind
