"""Tests for the text cell parsers. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import collect_rows
from trendstar.functions import cells, text
from trendstar.session import session_settings

INVALID_INTEGERS = (
    "",
    " ",
    "+",
    "1,204",
    "12K",
    "1.0",
    "1.5e6",
    "\t5",
    "5\n",
    "1 2",
    "٣",
    "9" * 21,
)

PARSER_CASES = {
    cells.text: {"": None, " ": " ", "None": "None"},
    cells.trimmed_text: {
        "": None,
        "  ": "",
        " a b ": "a b",
        "\ta\n": "\ta\n",
        "a\xa0": "a\xa0",
    },
    cells.int32: {" 07 ": 7, "-2147483648": -(2**31), "2147483648": None},
    cells.int64: {
        "05": 5,
        " +12 ": 12,
        "-1": -1,
        "0" * 25 + "3": 3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        **dict.fromkeys(INVALID_INTEGERS),
    },
    cells.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
    },
    cells.trending_day: {
        "24.30.04": date(2024, 4, 30),
        "24.01.02": date(2024, 2, 1),
        "99.31.12": date(2099, 12, 31),
        **dict.fromkeys(
            ("24.31.04", "24.04.30", "24.3.4", " 24.30.04", "24.30.04\n", "2024-05-03")
        ),
    },
    cells.utc_instant: {
        "2024-04-28T23:13:01.000Z": datetime(2024, 4, 28, 23, 13, 1),
        "2024-04-28T23:13:01": datetime(2024, 4, 28, 23, 13, 1),
        "2024-04-28T23:13Z": datetime(2024, 4, 28, 23, 13),
        "2024-04-28T23:13": datetime(2024, 4, 28, 23, 13),
        "2024-04-28": datetime(2024, 4, 28),
        "2024-05-01T01:00:00+05:30": datetime(2024, 4, 30, 19, 30),
        "2024-05-01T23:00:00-0200": datetime(2024, 5, 2, 1),
        **dict.fromkeys(
            (
                "2024-04-31T00:00:00Z",
                "2024-04-28T25:00:00Z",
                "2024",
                "now",
                "04/28/2024",
            )
        ),
    },
    text.tags_in: {
        'A|"a"| "b c" ||""': ["a", "b c"],
        'say "hi" now|É': ['say "hi" now', "é"],
        "[None]": [],
        "": [],
    },
    text.words_in: {"Café 4K, कि_x!": ["café", "4k", "कि", "x"], "\U0001f600 ²": []},
    text.hosts_in: {
        "HTTPS://A.example/x\nhttp://b-2.example:80 ftp://c": [
            "A.example",
            "b-2.example",
        ]
    },
    text.plain_host: {"WWW.www.a.example..": "www.a.example", "www.": "www", "...": ""},
}

SESSION_CONFS = {
    "strict": {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    },
    "lenient": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
    },
}


@pytest.mark.parametrize("session", SESSION_CONFS)
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsing_is_independent_of_session_config(spark, reader, session):
    expected = {None: None, **PARSER_CASES[reader]}
    with session_settings(spark, SESSION_CONFS[session]):
        input_df = make_df(spark, [(cell,) for cell in expected], "cell string")
        assert (
            dict(collect_rows(input_df.select("cell", reader(F.col("cell")))))
            == expected
        )
