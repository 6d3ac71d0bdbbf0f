"""Upkeep of the stored history, hourly bars and what was known at a move."""

from __future__ import annotations

import datetime as dt
import glob
import random
import threading

import pytest
from pyspark.sql import functions as F

from marketlake.operators import reports
from marketlake.operators.asof import with_latest
from marketlake.operators.reports import hourly_candles
from marketlake.plans import history as history_jobs
from marketlake.plans import indicators, market
from marketlake.schemas import TICK_HISTORY
from marketlake.sources import history, tables
from support import assert_matches_sql, assert_same_rows, rows_of

CASES = [(market.rollup_hourly_candles, market.ROLLUP_HOURLY_CANDLES_SQL),
         (indicators.extreme_move_context, indicators.EXTREME_MOVE_CONTEXT_SQL),
         (history_jobs.reprocess_day, history_jobs.REPROCESS_DAY_SQL)]


def _rows(df):
    return rows_of([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


@pytest.mark.parametrize("chunk", [7, 50, 10_000])
def test_latest_known_rows_match_brute_force(spark, chunk):
    rng = random.Random(chunk)
    rows = [(rng.choice("aab"), rng.choice([None, rng.randint(-50, 300)]), i) for i in range(300)] + [("only", 5, 300)]
    known = [(k, t, rng.choice([None, float(t)])) for k in "ab" for t in sorted(rng.sample(range(-40, 250), 12))]
    got = with_latest(spark.createDataFrame(rows, "k string, at long, i long"),
                      spark.createDataFrame(known, "k string, t long, v double").withColumn("seen", F.col("t")),
                      ["k"], "at", "t", chunk=chunk)
    want = []
    for k, at, i in rows:
        earlier = [(t, v) for key, t, v in known if key == k and at is not None and t <= at]
        t, v = max(earlier, key=lambda x: x[0]) if earlier else (None, None)
        want.append((k, at, i, v, t))
    assert_same_rows(_rows(got), want)


def test_later_data_never_changes_what_was_known(spark, sf001, scratch):
    ticks, candles = tables.ticks(spark, sf001), tables.candles(spark, sf001)
    cut = ticks.agg(F.percentile("event_ms", 0.5)).first()[0]
    for name, table in (("ticks", ticks), ("candles", candles)):
        table.where(F.col("event_ms") <= cut).write.parquet(f"{scratch}/{name}.parquet")
    whole = indicators.extreme_move_context(spark, sf001).where(F.col("event_ms") <= cut)
    part = indicators.extreme_move_context(spark, scratch)
    assert part.count() > 0
    assert_same_rows(_rows(part), _rows(whole))


def test_repeats_and_open_updates_leave_hourly_bars_alone(spark, odd):
    candles = tables.candles(spark, odd)
    more = candles.unionAll(candles).unionAll(candles.withColumn("is_closed", F.lit(False)).withColumn("close", F.lit(9.0)))
    assert_same_rows(_rows(hourly_candles(more)), _rows(hourly_candles(candles)))


# Made-up ticks, with symbols that are awkward in folder names and in SQL text.
SYMBOLS = ["AAA", "", "A b/%41", "q'\\x"]


def _history_table(spark, root, days):
    rows = [("ticker", s, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, float("nan"), None, None, 10 * i + d,
             None, dt.date(2025, 3, day) if day else None, False)
            for i, s in enumerate(SYMBOLS) for day in days for d in (0, 1)]
    for part in range(2):
        history.write_history(spark.createDataFrame(rows[part::2], TICK_HISTORY), f"{root}/first")
    table = f"{history_jobs.history_database(spark, root)}.tick_history"
    history.declare_tick_table(spark, table, f"{root}/first")
    return table


def test_only_the_partitions_of_the_day_are_replaced(spark, scratch):
    table = _history_table(spark, scratch, [4, 5, None])
    before = {f: open(f, "rb").read() for f in glob.glob(f"{scratch}/first/**/*.parquet", recursive=True)}
    day = spark.table(table).where("trade_date = '2025-03-05' and symbol <> 'AAA'").withColumn("price", F.lit(2.0))
    fresh = day.unionByName(day.limit(1).withColumn("symbol", F.lit("new")))
    others = _rows(spark.table(table).where("trade_date is null or trade_date <> '2025-03-05'"))
    history.write_history(fresh, f"{scratch}/second")
    for _ in range(2):
        history.replace_partitions(spark, table, TICK_HISTORY, f"{scratch}/second", "2025-03-05")
        held = spark.table(table)
        assert {(r.symbol, r.price) for r in held.where("trade_date = '2025-03-05'").collect()} == {
            ("A b/%41", 2.0), ("q'\\x", 2.0), ("new", 2.0)}
        assert_same_rows(_rows(held.where("trade_date is null or trade_date <> '2025-03-05'")), others)
    assert before == {f: open(f, "rb").read() for f in before}


def test_cleaning_keeps_one_row_of_each_snapshot(spark, scratch):
    table = _history_table(spark, scratch, [4, None])
    for run in range(2):
        history.clean_history(spark, table, TICK_HISTORY, f"{scratch}/clean{run}")
        held = spark.table(table)
        assert sorted((r.symbol or "", str(r.trade_date), r.seq) for r in held.collect()) == sorted(
            (s, day, 10 * i) for i, s in enumerate(SYMBOLS) for day in ("2025-03-04", "None"))
        assert len(held.inputFiles()) == 8


def test_a_broken_off_switch_leaves_whole_partitions(spark, scratch, monkeypatch):
    table = _history_table(spark, scratch, [4])
    run = spark.sql

    def failing(statement, *args, **more):
        if "q\\'" in statement and "SET LOCATION" in statement:
            raise OSError("made up for the test")
        return run(statement, *args, **more)

    monkeypatch.setattr(spark, "sql", failing)
    with pytest.raises(OSError):
        history.clean_history(spark, table, TICK_HISTORY, f"{scratch}/clean")
    monkeypatch.undo()
    counts = {r.symbol or "": r["count"] for r in spark.table(table).groupBy("symbol").count().collect()}
    assert set(counts) == set(SYMBOLS) and counts["q'\\x"] == 2
    history.replace_partitions(spark, table, TICK_HISTORY, f"{scratch}/clean")
    assert spark.table(table).count() == len(SYMBOLS)


def test_only_missing_rows_are_appended(spark, odd, scratch):
    ticks = reports.enrich_ticks(tables.ticks(spark, odd))
    path, whole = f"{scratch}/history", ticks.unionAll(ticks.where("seq % 5 = 0"))
    history.write_history(ticks.where("seq % 3 != 0"), path)
    stored = {f: open(f, "rb").read() for f in glob.glob(f"{path}/*/*/*.parquet")}
    history.append_missing(whole, path, TICK_HISTORY)
    assert all(open(f, "rb").read() == content for f, content in stored.items())
    recovered = history.read_tick_history(spark, path)
    assert_same_rows(_rows(recovered), _rows(whole.replace("", None, ["symbol"]).select(*TICK_HISTORY.names)))
    history.append_missing(whole, path, TICK_HISTORY)
    assert history.read_tick_history(spark, path).count() == whole.count()


def test_partitions_are_switched_side_by_side(spark, scratch):
    table = _history_table(spark, scratch, [4, 5])
    rows = spark.table(table).withColumn("price", F.lit(3.0))
    history.write_history(rows, f"{scratch}/second")
    both = threading.Barrier(2, timeout=60)

    class Session:
        """The session, but no partition is switched before a second one is about to be."""
        catalog = spark.catalog

        def sql(self, text):
            if " SET LOCATION " in text:
                both.wait()
            return spark.sql(text)

    history.replace_partitions(Session(), table, TICK_HISTORY, f"{scratch}/second")
    assert {r.price for r in spark.table(table).collect()} == {3.0}
