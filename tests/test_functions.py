"""Tests for column expressions on hand-picked values. The malformed inputs are synthetic."""

import sys
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from airtime.functions.numbers import parse_count
from airtime.functions.segments import content_hash, first_breach
from airtime.functions.text import clean_text, sentence_case
from airtime.functions.times import (
    floor_div,
    milliseconds,
    parse_duration,
    parse_instant,
    utc_day,
)
from airtime.schemas import RAW_SEGMENTS_TYPE, Table
from tests.comparison import collect_rows
from tests.plain_rules import cleaned, text_hash


def apply_column_function(spark, function, data_type: str, inputs) -> list:
    df = Table("inputs", {"value": data_type}).of(
        spark, [{"value": value} for value in inputs]
    )
    return [
        row["result"]
        for row in collect_rows(df.select(function(F.col("value")).alias("result")))
    ]


def assert_maps(spark, function, data_type: str, cases: dict) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_clean_text(spark):
    cases = {
        "Então, a RÚSSIA e o Irã!": "russia ira",
        "Ucra\u0302nia sanc\u0327a\u0303o": "ucrania sancao",
        "covid19casos pré-sal": "covid casos pre sal",
        "ﬁnal straße Ｃｈｉｎａ": "nal stra",
        "compara com paraguai": "compara paraguai",
        "né? 123 🌍": "",
        None: "",
    }
    assert_maps(spark, clean_text, "string", cases)


def test_clean_text_matches_reference_for_all_unicode_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        " ".join(f"ab{char}cd" for char in characters[i : i + 500])
        for i in range(0, len(characters), 500)
    ]
    assert apply_column_function(spark, clean_text, "string", texts) == [
        cleaned(text) for text in texts
    ]


def test_sentence_case_lowercases_subsequent_words(spark):
    assert_maps(
        spark,
        sentence_case,
        "string",
        {"arabia SAUDITA": "Arabia saudita", "áfrica": "África", "": ""},
    )


def test_parse_instant_requires_time_zone_and_valid_date(spark):
    invalid = (
        "2025-02-29T00:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T00:00:60Z",
        "2025-03-01T00:00:00",
        "2025-03-01 00:00:00Z",
        "2025-03-01T00:00:00.1234567Z",
        "2025-03-01T00:00:00Z\n",
        "2025-03-01T00:00:00+0300",
    )
    valid = {
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500000, UTC),
        "2025-03-01T22:00:00-03:00": datetime(2025, 3, 2, 1, tzinfo=UTC),
    }
    assert_maps(spark, parse_instant, "string", valid | dict.fromkeys(invalid))


def test_parse_duration(spark):
    invalid = dict.fromkeys(
        ["P", "PT", "PT1S2M", "pt1s", "P1W", "PT1.5S", "PT1234567890S", None]
    )
    valid = {"PT4M7S": 247, "P1DT2M": 86520, "P0D": 0, "P999999999D": 999999999 * 86400}
    assert_maps(spark, parse_duration, "string", valid | invalid)


def test_parse_count_accepts_ascii_digits_and_defaults_to_zero(spark):
    invalid = dict.fromkeys([None, "", "-1", "+1", " 1", "1.0", "٣", "9" * 19], 0)
    assert_maps(
        spark, parse_count, "string", {"007": 7, "9" * 18: 10**18 - 1} | invalid
    )


def test_floor_div_rounds_down_without_precision_loss(spark):
    assert_maps(
        spark,
        lambda value: floor_div(value, 7),
        "bigint",
        {n: n // 7 for n in (-8, -7, -1, 0, 6, 2**62 + 1)},
    )


def test_milliseconds_rounds_half_up(spark):
    assert_maps(
        spark,
        milliseconds,
        "double",
        {0.0625: 63, 0.0004: 0, 2.0: 2000, 86400.1875: 86400188},
    )


def test_utc_day_ignores_session_time_zone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    cases = {
        datetime(year, 12, 31, 23, 59, tzinfo=UTC): date(year, 12, 31)
        for year in (1969, 2024)
    }
    assert_maps(non_utc_session, utc_day, "timestamp", cases)


def test_content_hash_uses_raw_text_and_ignores_timing(spark):
    tracks = [
        [{"text": "Olá", "start": 0.0}, {"text": "mundo"}],
        [{"text": "Olá mundo", "start": 9.0}],
        [{"text": "olá mundo"}],
        [{"text": "Olá"}, None],
    ]
    expected = [
        text_hash(["Olá mundo"]),
        text_hash(["Olá mundo"]),
        text_hash(["olá mundo"]),
        None,
    ]
    assert (
        apply_column_function(spark, content_hash, RAW_SEGMENTS_TYPE, tracks)
        == expected
    )


def test_invalid_timing_violates_contract_only_for_segments_with_words(spark):
    valid_segment = {"text": "guerra", "start": 0.0, "duration": 1.0}
    overrides = [
        {"start": float("nan")},
        {"duration": 0.0},
        {"text": None},
        {"text": "é?", "duration": -1.0},
    ]
    violations = [
        f"contract check on {field}: segment 1"
        for field in ("start", "duration", "text")
    ]
    assert apply_column_function(
        spark,
        first_breach,
        RAW_SEGMENTS_TYPE,
        [[valid_segment, valid_segment | override] for override in overrides],
    ) == [*violations, None]
