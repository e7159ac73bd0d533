"""Column expressions for parsing the feed's numeric and date strings and formatting player names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Maps accented lowercase European letters to their base letters using Unicode NFD decomposition.
_ACCENT_FOLDING_MAP = {
    letter: parts[0]
    for letter in map(chr, range(0x2000))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def integer_from_text(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, allowing a sign and surrounding spaces; return null for invalid input."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def score_from_text(text: Column) -> Column:
    """Parse a score as a 32-bit integer; return null for invalid input such as ``"88 (OT)"``."""
    return integer_from_text(text, "int")


def date_from_text(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` date; return null for other formats and invalid calendar dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def player_label(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", first_name, last_name)


def bare_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, spaces and punctuation; null becomes an empty string."""
    alphanumeric = F.regexp_replace(
        F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}]", ""
    )
    return F.translate(
        alphanumeric,
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
