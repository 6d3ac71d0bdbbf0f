"""Which values count as numbers in venue frames; all frames here are made up."""

import datetime as dt
import json

import pytest

from marketlake.operators import feed, reports
from marketlake.schemas import FRAME

ARRIVED = dt.datetime(2025, 3, 3, 12, 0)


def _frames(spark, events):
    return spark.createDataFrame([(json.dumps(e), ARRIVED, i) for i, e in enumerate(events)], FRAME)


@pytest.mark.parametrize("value", [True, "NaN", "Infinity", "1.5d", "abc", None, ""])
def test_values_that_are_not_numbers_reject_the_frame(spark, value):
    frames = _frames(spark, [{"e": "24hrMiniTicker", "E": 1, "s": "A", "c": value}])
    assert [r.reason for r in feed.reject_frames(frames).collect()] == ["bad_number"]


@pytest.mark.parametrize("value, price", [("1.5", 1.5), (2, 2.0), ("-3e2", -300.0), (".5", 0.5), ("7.", 7.0)])
def test_numbers_may_be_quoted(spark, value, price):
    frames = _frames(spark, [{"e": "24hrMiniTicker", "E": 1, "s": "A", "c": value}])
    assert [r.price for r in feed.normalize_tick_frames(frames).collect()] == [price]


def test_boolean_event_time_is_rejected(spark):
    frames = _frames(spark, [{"e": "24hrMiniTicker", "E": True, "s": "A", "c": "1"}])
    assert [r.reason for r in feed.reject_frames(frames).collect()] == ["bad_time"]


def test_absurd_event_time_gives_no_date(spark):
    frames = _frames(spark, [{"e": "24hrMiniTicker", "E": e, "s": "A", "c": "1"}
                             for e in (9_000_000_000_000_000_000, -9_223_372_036_854_775_808, 86_400_000)])
    rows = reports.enrich_ticks(feed.normalize_tick_frames(frames)).collect()
    assert sorted(str(r.trade_date) for r in rows) == ["1970-01-02", "None", "None"]
