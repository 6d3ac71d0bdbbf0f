"""Feed normalisation: raw venue frames to tick and candle rows, and the
keyed records exchanged through the message broker.

A frame is JSON text, either bare or wrapped as ``{"stream":..,"data":{..}}``.
Frames are parsed once into a VARIANT value; fields are then read with
variant paths, which are case-sensitive (frames carry both ``e`` and ``E``,
``t`` and ``T``) and accept numbers written bare or quoted.

Every frame ends up in exactly one of three places: a normalised row, the
reject table with a reason, or nowhere (other event kinds and subscription
replies are ignored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import iso_utc
from marketlake.schemas import CANDLE_RECORD, KLINE_TOPIC, TICK_RECORD, TICKER_TOPIC

TICKER_EVENT = "24hrMiniTicker"
KLINE_EVENT = "kline"

# Wire keys of a ticker event and the tick fields they fill (absent: 0).
TICKER_NUMBERS = [("c", "price"), ("o", "open"), ("h", "high"), ("l", "low"),
                  ("v", "volume"), ("q", "quote_volume"), ("P", "change_pct")]
# Bar keys of a kline event, read from its "k" object.
KLINE_NUMBERS = [("o", "open"), ("h", "high"), ("l", "low"), ("c", "close"), ("v", "volume")]

# Numbers as the venue writes them, quoted or bare.
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

REASON_INVALID_JSON = "invalid_json"
REASON_BAD_NUMBER = "bad_number"
REASON_BAD_TIME = "bad_time"


def _node(path: str) -> Column:
    # SQL NULL when the key is absent; a VARIANT (possibly JSON null) otherwise.
    return F.expr(f"variant_get(_ev, '{path}')")


def _present(path: str) -> Column:
    return _node(path).isNotNull()


def _decimal(path: str, kind: str) -> Column:
    # A cast alone would also take true, "NaN", "Infinity" and "1.5d".
    text = F.try_variant_get(F.col("_ev"), path, "string")
    return F.when(text.rlike(DECIMAL), F.try_variant_get(F.col("_ev"), path, kind))


def _number(path: str) -> Column:
    return _decimal(path, "double")


def _integer(path: str) -> Column:
    return _decimal(path, "bigint")


def _bad_number(path: str) -> Column:
    """Present, but JSON null or not convertible to a number."""
    return _present(path) & (F.expr(f"is_variant_null(variant_get(_ev, '{path}'))")
                             | _number(path).isNull())


def _bad_integer(path: str) -> Column:
    """Present, but not an integer (a fraction, text or null)."""
    exact = F.try_variant_get(F.col("_ev"), path, "decimal(38,9)")
    as_long = _integer(path)
    return _present(path) & (as_long.isNull() | exact.isNull()
                             | (exact != as_long.cast("decimal(38,9)")))


def classify_frames(frames: DataFrame) -> DataFrame:
    """Parse frames and decide each one's fate.

    Adds ``_ev`` (the event object as VARIANT), ``event`` ('ticker', 'kline'
    or null for ignored frames) and ``reason`` (null unless rejected).
    Works on batch and streaming frames alike.
    """
    parsed = frames.withColumn("_v", F.try_parse_json("raw"))
    # Text that parses and starts with '{' is a JSON object.
    is_object = F.col("_v").isNotNull() & F.col("raw").rlike(r"^\s*\{")
    data_is_object = F.coalesce(
        F.expr("startswith(schema_of_variant(variant_get(_v, '$.data')), 'OBJECT')"),
        F.lit(False))
    ev = F.when(data_is_object, F.expr("variant_get(_v, '$.data')")).otherwise(F.col("_v"))
    e = F.try_variant_get(F.col("_ev"), "$.e", "string")
    event = (F.when(e == F.lit(TICKER_EVENT), F.lit("ticker"))
             .when(e == F.lit(KLINE_EVENT), F.lit("kline")))
    ticker_bad = _any([_bad_number(f"$.{key}") for key, _ in TICKER_NUMBERS])
    kline_bad = _any([_bad_number(f"$.k.{key}") for key, _ in KLINE_NUMBERS])
    bad_number = (F.when(F.col("event") == "ticker", ticker_bad)
                  .when(F.col("event") == "kline", kline_bad))
    reason = (F.when(~F.col("_object"), F.lit(REASON_INVALID_JSON))
              .when(F.col("event").isNull(), F.lit(None))
              .when(bad_number, F.lit(REASON_BAD_NUMBER))
              .when(_bad_integer("$.E"), F.lit(REASON_BAD_TIME)))
    staged = (parsed.withColumn("_object", is_object)
              .withColumn("_ev", F.when(F.col("_object"), ev))
              .withColumn("event", F.when(F.col("_object"), event))
              .withColumn("reason", reason.cast("string")))
    # Routing filters on event and reason would otherwise be pushed below
    # these projections with the parse copied into every reference (filters
    # get no common-subexpression elimination).  Emitting each row through a
    # one-element generator fixes the columns once; filters stay above it.
    return staged.select(F.inline(F.array(F.struct(*[F.col(c) for c in staged.columns]))))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _defaulted(path: str, default: Column) -> Column:
    return F.when(_present(path), _number(path)).otherwise(default)


def _symbol() -> Column:
    # Upper-cased as sent, not trimmed; an absent symbol is ''.
    return F.coalesce(F.upper(F.try_variant_get(F.col("_ev"), "$.s", "string")), F.lit(""))


def _event_ms() -> Column:
    # Event time from E; frames without one take their arrival time.
    return F.when(_present("$.E"), _integer("$.E")).otherwise(F.unix_millis("received_at"))


def _tick_fields(derive_change: bool = False) -> list[tuple[str, Column]]:
    zero = F.lit(0.0)
    numbers = [(name, _defaulted(f"$.{key}", zero)) for key, name in TICKER_NUMBERS]
    if derive_change:
        price = _defaulted("$.c", zero)
        open_ = _defaulted("$.o", zero)
        derived = F.try_divide(F.lit(100.0) * (price - open_), open_)
        numbers[-1] = ("change_pct", _defaulted("$.P", derived))
    return [("kind", F.lit("ticker")), ("symbol", _symbol()), *numbers,
            ("event_ms", _event_ms()), ("ingested_at", iso_utc("received_at")),
            ("seq", F.col("seq"))]


def _whole(path: str) -> Column:
    """An integer that never rejects its frame: anything else gives null."""
    return F.when(~_bad_integer(path), _integer(path))


def _candle_fields() -> list[tuple[str, Column]]:
    zero = F.lit(0.0)
    prices = {name: _defaulted(f"$.k.{key}", zero) for key, name in KLINE_NUMBERS}
    closed = F.when(_present("$.k.x"),
                    F.try_variant_get(F.col("_ev"), "$.k.x", "boolean")).otherwise(F.lit(False))
    trades = F.when(_present("$.k.n"), _whole("$.k.n")).otherwise(F.lit(0).cast("long"))
    return [("kind", F.lit("kline")), ("symbol", _symbol()),
            ("bar_interval", F.try_variant_get(F.col("_ev"), "$.k.i", "string")),
            ("open_ms", _whole("$.k.t")), ("close_ms", _whole("$.k.T")),
            *[(name, prices[name]) for name in ("open", "high", "low", "close", "volume")],
            ("is_closed", closed), ("trade_count", trades),
            ("event_ms", _event_ms()), ("ingested_at", iso_utc("received_at")),
            ("seq", F.col("seq"))]


def _reject_fields() -> list[tuple[str, Column]]:
    return [(c, F.col(c)) for c in ("seq", "received_at", "raw", "reason")]


def _is_tick() -> Column:
    return (F.col("event") == F.lit("ticker")) & F.col("reason").isNull()


def _is_candle() -> Column:
    return (F.col("event") == F.lit("kline")) & F.col("reason").isNull()


def _select(df: DataFrame, fields: list[tuple[str, Column]]) -> DataFrame:
    return df.select(*[c.alias(n) for n, c in fields])


def tick_rows(classified: DataFrame, derive_change: bool = False) -> DataFrame:
    """Ticker frames that passed the checks, as tick rows.

    The mini-ticker stream carries no 24-hour change (key P), so by default
    it is 0.  With ``derive_change`` an absent P is computed as
    100 x (price - open) / open instead (null when open is 0).
    """
    return _select(classified.where(_is_tick()), _tick_fields(derive_change))


def candle_rows(classified: DataFrame) -> DataFrame:
    """Kline frames that passed the checks, as candle update rows."""
    return _select(classified.where(_is_candle()), _candle_fields())


def rejected_frames(classified: DataFrame) -> DataFrame:
    """Frames that could not be normalised, with the reason."""
    return _select(classified.where(F.col("reason").isNotNull()), _reject_fields())


def routed_rows(classified: DataFrame, derive_change: bool = False) -> DataFrame:
    """Every kept frame as one row of a wide schema with an ``output``
    column ('ticks', 'candles' or 'rejected'), so one pass over the frames
    can feed a single sink partitioned by output.  Columns that an output
    does not have are null; ignored frames give no row."""
    output = (F.when(_is_tick(), F.lit("ticks")).when(_is_candle(), F.lit("candles"))
              .when(F.col("reason").isNotNull(), F.lit("rejected")))
    routes = [("ticks", dict(_tick_fields(derive_change))),
              ("candles", dict(_candle_fields())),
              ("rejected", dict(_reject_fields()))]
    names: list[str] = []
    for _, cols in routes:
        names += [n for n in cols if n not in names]
    out = []
    for name in names:
        expr = None
        for route, cols in routes:
            if name in cols:
                cond = F.col("output") == F.lit(route)
                expr = F.when(cond, cols[name]) if expr is None else expr.when(cond, cols[name])
        out.append(expr.alias(name))
    return (classified.withColumn("output", output).where(F.col("output").isNotNull())
            .select("output", *out))


def routed_output(routed: DataFrame, output: str) -> DataFrame:
    """The rows and columns of one output of ``routed_rows``."""
    fields = {"ticks": _tick_fields(), "candles": _candle_fields(),
              "rejected": _reject_fields()}[output]
    return routed.where(F.col("output") == F.lit(output)).select(*[n for n, _ in fields])


def normalize_tick_frames(frames: DataFrame, derive_change: bool = False) -> DataFrame:
    return tick_rows(classify_frames(frames), derive_change)


def normalize_candle_frames(frames: DataFrame) -> DataFrame:
    return candle_rows(classify_frames(frames))


def reject_frames(frames: DataFrame) -> DataFrame:
    return rejected_frames(classify_frames(frames))


# ---------------------------------------------------------------------------
# Broker records.

def encode_records(rows: DataFrame, topic: str) -> DataFrame:
    """Rows as keyed records for ``topic``: key = symbol bytes (null when the
    symbol is empty or null), value = JSON of every column except seq, with
    null fields written out."""
    cols = [c for c in rows.columns if c != "seq"]
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return rows.select(F.lit(topic).alias("topic"),
                       F.encode(F.nullif(F.col("symbol"), F.lit("")), "UTF-8").alias("key"),
                       F.encode(value, "UTF-8").alias("value"))


def publish_records(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Ticks to the ticker topic and candles to the kline topic."""
    return encode_records(ticks, TICKER_TOPIC).unionByName(encode_records(candles, KLINE_TOPIC))


def _decode(records: DataFrame, schema) -> DataFrame:
    # from_json keeps the other fields when one has the wrong type, and gives
    # all-null fields for a null or unparseable value.
    parsed = records.select(F.from_json(F.col("value").cast("string"), schema).alias("r"),
                            F.col("offset").alias("seq"))
    return (parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields], "seq")
            .where(F.col("symbol").isNotNull()))


def decode_ticks(records: DataFrame) -> DataFrame:
    """Ticker-topic records to tick rows, seq = offset; rows without a symbol
    (including undecodable records) are dropped."""
    return _decode(records.where(F.col("topic") == F.lit(TICKER_TOPIC)), TICK_RECORD)


def decode_candles(records: DataFrame) -> DataFrame:
    """Kline-topic records to candle update rows, seq = offset."""
    return _decode(records.where(F.col("topic") == F.lit(KLINE_TOPIC)), CANDLE_RECORD)


# ---------------------------------------------------------------------------
# Pair selection.

def watched_pairs(watchlist: DataFrame, list_name: str = "default") -> DataFrame:
    """Distinct configured pairs of one list, trimmed of spaces and tabs and
    lower-cased; null and empty entries watch nothing."""
    pair = F.lower(F.regexp_replace(F.col("pair"), r"^[ \t]+|[ \t]+$", ""))
    return (watchlist.where(F.col("list_name") == F.lit(list_name))
            .select(pair.alias("_pair")).where(F.col("_pair") != F.lit("")).distinct())


def select_symbols(rows: DataFrame, watchlist: DataFrame, list_name: str = "default") -> DataFrame:
    """Rows whose symbol, trimmed and ignoring case, is on the watchlist.

    Spark broadcasts the pair list while it is small, so the rows are then
    filtered in place without a shuffle.
    """
    pairs = watched_pairs(watchlist, list_name)
    key = F.lower(F.btrim("symbol", F.lit(" \t")))
    return (rows.join(pairs, key == F.col("_pair"), "left_semi"))
