"""Frame normalisation against a direct Python statement of the frame rules,
on randomly built frames.  All frames here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from marketlake.operators import feed

RECEIVED = dt.datetime(2025, 3, 3, 12, 0, 0, 123456)
RECEIVED_MS = int(RECEIVED.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
INGESTED = "2025-03-03T12:00:00.123456+00:00"


def _number_value(rng):
    return rng.choice([
        lambda: round(rng.uniform(-50, 50), 4),                 # bare number
        lambda: str(round(rng.uniform(0, 5000), 6)),            # quoted number
        lambda: rng.randint(-100, 100),                         # bare integer
        lambda: None,                                           # JSON null
        lambda: rng.choice(["abc", "n/a", "", "1.2.3"]),        # not a number
    ])()


def _integer_value(rng):
    return rng.choice([
        lambda: rng.randint(1_700_000_000_000, 1_800_000_000_000),
        lambda: str(rng.randint(1_700_000_000_000, 1_800_000_000_000)),
        lambda: rng.randint(1, 10) + 0.5,                       # a fraction
        lambda: None,
        lambda: "late",
    ])()


def _event(rng, kind):
    ev = {"e": kind}
    if rng.random() < 0.8:
        ev["E"] = _integer_value(rng) if rng.random() < 0.3 else rng.randint(1_700_000_000_000,
                                                                             1_800_000_000_000)
    if rng.random() < 0.9:
        ev["s"] = rng.choice(["aaausd", "BbbUsd", " ccc ", "DDD"])
    if kind == "kline":
        if rng.random() < 0.9:
            k = {}
            for key in ["o", "h", "l", "c", "v"]:
                if rng.random() < 0.85:
                    k[key] = _number_value(rng) if rng.random() < 0.2 else str(rng.uniform(1, 9))
            for key in ["t", "T", "n"]:
                if rng.random() < 0.85:
                    k[key] = rng.choice([_integer_value(rng), True]) if rng.random() < 0.3 else rng.randint(1, 10**12)
            if rng.random() < 0.85:
                k["x"] = rng.choice([True, False, None])
            if rng.random() < 0.8:
                k["i"] = "1m"
            ev["k"] = k
    else:
        for key in ["c", "o", "h", "l", "v", "q", "P"]:
            if rng.random() < 0.85:
                ev[key] = _number_value(rng) if rng.random() < 0.2 else str(rng.uniform(1, 9))
    return ev


def _frame(rng):
    r = rng.random()
    if r < 0.05:
        return rng.choice(["", "ping", '{"e":"kline","s":', "[1, 2]", '"text"', "42"])
    kind = rng.choice(["24hrMiniTicker", "kline", "depthUpdate", "24HRMINITICKER"])
    ev = _event(rng, kind)
    if rng.random() < 0.5:
        return json.dumps({"stream": "x@y", "data": ev})
    if rng.random() < 0.05:
        return json.dumps({"data": "not an object", **ev})
    return json.dumps(ev)


def _is_number(v):
    if v is None or isinstance(v, (dict, list)):
        return False
    try:
        float(v)
        return True
    except ValueError:
        return False


def _is_integer(v):
    if v is None or isinstance(v, (dict, list, bool)):
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return v == math.floor(v)
    try:
        int(str(v).strip())
        return True
    except ValueError:
        return False


def _expected(raw):
    """(output, row) per the rules: output is 'ticks', 'candles', 'rejected'
    (row = reason) or None for ignored frames."""
    try:
        frame = json.loads(raw)
    except ValueError:
        return "rejected", "invalid_json"
    if not isinstance(frame, dict):
        return "rejected", "invalid_json"
    ev = frame["data"] if isinstance(frame.get("data"), dict) else frame
    kind = ev.get("e")
    if kind not in ("24hrMiniTicker", "kline"):
        return None, None
    k = ev.get("k") if isinstance(ev.get("k"), dict) else {}
    if kind == "24hrMiniTicker":
        numbers = [(ev, key) for key in ["c", "o", "h", "l", "v", "q", "P"]]
    else:
        numbers = [(k, key) for key in ["o", "h", "l", "c", "v"]]
    if any(key in obj and not _is_number(obj[key]) for obj, key in numbers):
        return "rejected", "bad_number"
    if "E" in ev and not _is_integer(ev["E"]):
        return "rejected", "bad_time"
    symbol = str(ev["s"]).upper() if "s" in ev else ""
    event_ms = int(float(ev["E"])) if "E" in ev else RECEIVED_MS

    def num(obj, key):
        return float(obj[key]) if key in obj else 0.0

    def integer(obj, key, default):
        if key in obj:
            return int(float(obj[key])) if _is_integer(obj[key]) else None
        return default
    if kind == "24hrMiniTicker":
        return "ticks", ("ticker", symbol, *[num(ev, key) for key in "cohlvqP"], event_ms,
                         INGESTED)
    closed = k["x"] if "x" in k else False
    return "candles", ("kline", symbol, k.get("i"), integer(k, "t", None), integer(k, "T", None),
                       num(k, "o"), num(k, "h"), num(k, "l"), num(k, "c"), num(k, "v"), closed,
                       integer(k, "n", 0), event_ms, INGESTED)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_frames_follow_the_rules(spark, seed):
    rng = random.Random(seed)
    raws = [_frame(rng) for _ in range(400)]
    frames = spark.createDataFrame([(r, RECEIVED, i) for i, r in enumerate(raws)],
                                   "raw string, received_at timestamp, seq long")
    classified = feed.classify_frames(frames)
    got = {"ticks": {r.seq: tuple(r)[:-1] for r in feed.tick_rows(classified).collect()},
           "candles": {r.seq: tuple(r)[:-1] for r in feed.candle_rows(classified).collect()},
           "rejected": {r.seq: r.reason for r in feed.rejected_frames(classified).collect()}}
    for seq, raw in enumerate(raws):
        output, row = _expected(raw)
        for name, rows in got.items():
            if name != output:
                assert seq not in rows, (raw, name)
        if output is None:
            continue
        assert seq in got[output], (raw, output)
        actual = got[output][seq]
        if output == "rejected":
            assert actual == row, raw
        else:
            assert len(actual) == len(row)
            for a, b in zip(actual, row):
                assert a == pytest.approx(b) if isinstance(b, float) else a == b, (raw, actual)
