"""Tests for parsing numbers and dates, normalizing names, and extracting UTC dates and hours."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from courtledger.functions import clock, text
from tests.compare import to_multiset, rows
from tests.feed import create_df

PARSER_CASES = {
    text.integer_from_text: {
        **dict.fromkeys(["14", " 14  ", "0014", "+14"], 14),
        **{"-3": -3, str(2**63 - 1): 2**63 - 1},
        **dict.fromkeys(
            [None, "", "TBD", "88 (OT)", "1.0", "\t14", "14\n", "١٤", str(2**63)]
        ),
    },
    text.score_from_text: {"101": 101, str(2**31 - 1): 2**31 - 1, str(2**31): None},
    text.date_from_text: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [None, "2023-02-29", "2023-1-5", "2023-11-05T10", "2023", "0000-01-01"]
        ),
    },
    text.bare_name: {
        **dict.fromkeys(["Åsa-Lé", " ASA LE ", "A\u030asale\u0301", "asa'le"], "asale"),
        **{"Ёлка": "елка", "李": "李", None: "", " - ": ""},
    },
}


@pytest.mark.parametrize("read", PARSER_CASES)
def test_text_is_parsed_strictly(spark, read):
    input_df = create_df(
        spark, "text string", [(raw_value,) for raw_value in PARSER_CASES[read]]
    )
    result_df = input_df.withColumn("value", read(F.col("text")))
    assert rows(result_df) == to_multiset(*PARSER_CASES[read].items())


def test_hours_and_dates_are_utc_in_any_session_timezone(spark):
    iso_strings = [
        "2024-02-29T23:59:59.999999Z",
        "2024-03-01T00:00Z",
        "1969-12-31T23:30Z",
    ]
    timestamps = [datetime.fromisoformat(iso_string) for iso_string in iso_strings]
    result_df = create_df(spark, "at timestamp", [(ts,) for ts in timestamps]).select(
        clock.utc_date("at").alias("day"),
        clock.hour_of_day(clock.epoch_hour("at")).alias("hour"),
    )
    assert rows(result_df) == to_multiset(*((ts.date(), ts.hour) for ts in timestamps))
