from datetime import datetime

import pytest
from pyspark.sql import functions as F

from inktrail.functions.timestamps import (
    hour_start,
    hours_to_sign,
    iso_micros,
    iso_seconds,
    month_label,
    parse_time,
    time_literal,
    whole_days_between,
)
from inktrail.sources.tables import single_row
from tests.builders import NOW, make_df

TEN_AM = datetime(2024, 3, 1, 10)

VALID_TIMESTAMPS = {
    "2024-03-01T10:00:00Z": TEN_AM,
    "2024-03-01T10:00:00.1234569Z": TEN_AM.replace(microsecond=123456),
    "2024-03-01T10:00:00,5": TEN_AM.replace(microsecond=500000),
    "2024-03-01T10:00:00-03:00": TEN_AM,
    "2024-03-01T10:00:00+0530": TEN_AM,
    "2024-03-01 10:00": TEN_AM,
    "2024-03-01T10:00Z": TEN_AM,
    "20240301T100000Z": TEN_AM,
    "2024-03-01": datetime(2024, 3, 1),
    "20240229": datetime(2024, 2, 29),
    "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "now",
    "2024",
    "2024-03",
    "2024-3-1",
    "2024-0301",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-01T",
    "2023-02-29",
    "0000-01-01T00:00:00Z",
    "2024-02-30T00:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:60Z",
    "2024-03-01T10:00:00 UTC",
    "2024-03-01T10:00:00+25:00",
]


@pytest.fixture(scope="module")
def readings(spark):
    input_df = make_df(
        spark,
        "text string",
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
    )
    return dict(input_df.select("text", parse_time(F.col("text"))).collect())


@pytest.mark.parametrize("text", VALID_TIMESTAMPS)
def test_valid_timestamp_parses_without_timezone_conversion(readings, text):
    assert readings[text] == VALID_TIMESTAMPS[text]


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_invalid_timestamp_parses_to_null(readings, text):
    assert readings[text] is None


def test_hours_to_sign_matches_python_round_for_every_second_of_two_days(spark):
    start = time_literal(NOW)
    hours = hours_to_sign(start, start + F.make_dt_interval(secs=F.col("id")))
    for seconds, rounded in spark.range(-86_400, 86_400).select("id", hours).collect():
        assert repr(rounded) == repr(round(seconds / 3600, 2) + 0.0)


def test_duration_is_null_when_either_timestamp_is_null(spark):
    start = time_literal(NOW)
    null_time = time_literal(None)
    result_df = single_row(
        spark, a=hours_to_sign(start, null_time), b=whole_days_between(null_time, start)
    )
    assert tuple(result_df.first()) == (None, None)


def test_dst_gap_does_not_shift_timestamps_or_durations(spark):
    dst_gap_time = time_literal(datetime(2024, 3, 10, 2, 30, 5, 120000))
    result_df = single_row(
        spark,
        seconds=iso_seconds(dst_gap_time),
        micros=iso_micros(dst_gap_time),
        month=month_label(dst_gap_time),
        hour=hour_start(dst_gap_time),
        hours=hours_to_sign(time_literal(TEN_AM), time_literal(TEN_AM.replace(day=11))),
    )
    assert tuple(result_df.first()) == (
        "2024-03-10T02:30:05Z",
        "2024-03-10T02:30:05.120000",
        "2024-03",
        datetime(2024, 3, 10, 2),
        240.0,
    )
