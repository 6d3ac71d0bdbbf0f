"""Toxicity scores from a small convolutional text classifier.

Words are hashed into two embedding tables and summed, so a word shares its
whole embedding with another only if both hashes collide.  Filters of several
widths slide over the words, each keeps its largest response over the whole
text, and a logistic layer turns the responses into a score.  The network is
trained in numpy on a bounded sample of labelled documents; thresholds for
rejecting a document are then calibrated for each language on all labelled
rows that took no part in the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import hash_words, text_slices
from marketlake.sources.tables import read_table

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
SLOTS = 1 << 16
# At most this many labelled rows and bytes of text reach the training.
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 24 << 20
# Longer texts take no part in the training; they are scored like all others.
SAMPLE_TEXT = 200_000
# Steps between possible thresholds, and the rows of either label that a language needs for its own.
STEPS = 1000
LEAST_ROWS = 20
WORDS_AT_ONCE = 1 << 17


@dataclass
class Model:
    """Weights of the network, and the score from which each language rejects."""

    table: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict = field(default_factory=dict)
    common_threshold: float = 0.5

    def threshold(self, lang: str | None) -> float:
        return self.thresholds.get(lang, self.common_threshold)


def _slots(hashes: np.ndarray) -> np.ndarray:
    first = hashes % np.uint64(SLOTS)
    second = (hashes >> np.uint64(32)) % np.uint64(SLOTS) + np.uint64(SLOTS)
    return np.stack([first, second], 1).astype(np.int64)


def _pool(model: Model, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of every filter over one text, and where it was."""
    best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
    where = np.full(len(best), -1, np.int64)
    reach = max(WIDTHS) - 1
    for start in range(0, len(slots), WORDS_AT_ONCE):
        part = slots[start:start + WORDS_AT_ONCE + reach]
        embedded = model.table[part[:, 0]] + model.table[part[:, 1]]
        for k, width in enumerate(WIDTHS):
            count = len(part) - width + 1
            if count < 1:
                continue
            response = sum(embedded[i:i + count] @ model.filters[k][i] for i in range(width)) + model.biases[k]
            top = response.argmax(0)
            value = response[top, np.arange(FILTERS)]
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            better = value > best[own]  # responses below zero count as none
            best[own] = np.where(better, value, best[own])
            where[own] = np.where(better, top + start, where[own])
    return best, where


def _score(model: Model, slots: np.ndarray) -> float:
    z = float(_pool(model, slots)[0] @ model.weights + model.bias)
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 0.05, seed: int = 7) -> Model:
    """Fit the network by stochastic gradient steps with adaptive rates.

    The first embedding dimension and filter start from smoothed log odds of
    each hashed word, the rest from small random values; without that head
    start, max pooling rarely selects the few words that matter.
    """
    rng = np.random.default_rng(seed)
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    slots = _slots(hashes)
    table = rng.normal(0, 0.01, (2 * SLOTS, DIMENSIONS)).astype(np.float32)
    filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
    model = Model(table, filters, biases, np.zeros(len(WIDTHS) * FILTERS, np.float32), 0.0)
    positives = int(labels.sum())
    if not len(labels) or positives in (0, len(labels)):
        model.bias = float(np.log((positives + 0.5) / (len(labels) - positives + 0.5)))
        return model
    seen = np.zeros((2, 2 * SLOTS))
    for i, label in enumerate(labels):
        seen[int(label), np.unique(slots[offsets[i]:offsets[i + 1]])] += 1
    rates = (seen + 0.5) / np.array([[len(labels) - positives + 1], [positives + 1]])
    table[:, 0] = np.log(rates[1] / rates[0]) / 4
    for kernel in filters:
        kernel[:, :, 0] = 0
        kernel[0, 0, 0] = 1
    model.weights[::FILTERS] = 1
    model.bias = -1.5
    weigh = np.where(labels == 1, len(labels) / (2 * positives), len(labels) / (2 * (len(labels) - positives)))
    squares = [np.full_like(x, 1e-3) for x in (table, *filters, *biases, model.weights)]
    bias_square = 1e-3

    def step(array, square, index, gradient):
        np.add.at(square, index, gradient ** 2)
        np.subtract.at(array, index, rate * gradient / np.sqrt(square[index]))

    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            own = slots[offsets[i]:offsets[i + 1]]
            best, where = _pool(model, own)
            z = float(best @ model.weights + model.bias)
            error = float((1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[i]) * weigh[i])
            if abs(error) < 1e-3:
                continue
            back = error * model.weights
            step(model.weights, squares[-1], slice(None), error * best)
            bias_square += error ** 2
            model.bias -= rate * error / np.sqrt(bias_square)
            for k, width in enumerate(WIDTHS):
                for f in np.flatnonzero(where[k * FILTERS:(k + 1) * FILTERS] >= 0):
                    place, slope = where[k * FILTERS + f], back[k * FILTERS + f]
                    words = own[place:place + width]
                    inputs = table[words[:, 0]] + table[words[:, 1]]
                    kernel = filters[k][:, :, f].copy()
                    step(filters[k], squares[1 + k], (slice(None), slice(None), f), slope * inputs)
                    step(biases[k], squares[1 + len(WIDTHS) + k], f, slope)
                    for column in (0, 1):
                        step(table, squares[0], words[:, column], slope * kernel)
    return model


def _train_on(most_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic, size = [], [], 0
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            if size + len(text or "") <= most_bytes:
                size += len(text or "")
                texts.append(text or "")
                toxic.append(label)
    model = train(texts, np.array(toxic, float))
    yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(model)], pa.binary())], names=["model"])


def best_threshold(counts: np.ndarray) -> float:
    """The threshold with the fewest errors; the middle one, if several are next to each other.

    ``counts`` has the clean and the toxic rows for each step of the score.
    """
    missed = np.concatenate([[0], np.cumsum(counts[1])])
    wronged = np.concatenate([np.cumsum(counts[0][::-1])[::-1], [0]])
    errors = missed + wronged
    first = int(np.argmin(errors))
    last = first + int(np.argmax(np.append(errors[first:] != errors[first], True))) - 1
    return (first + last) / 2 / (counts.shape[1] - 1)


def calibrate(model: Model, documents: DataFrame, labels: DataFrame) -> None:
    """Set each language's threshold from all labelled ``documents`` given.

    Spark scores the documents and counts them by language, label and step of
    the score, so scores meet the labels, not texts, and only counts reach the
    driver.  Languages with few rows of
    either label share the threshold of all rows together.
    """
    step = F.floor(F.col("toxicity_score") * STEPS).cast("int").alias("step")
    scored = (score_documents(documents.select("doc_id", "text", "lang"), model).select("doc_id", "lang", step)
              .join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id"))
    counts: dict[str | None, np.ndarray] = {}
    for lang, label, at, count in scored.groupBy("lang", "label", "step").count().toLocalIterator():
        counts.setdefault(lang, np.zeros((2, STEPS + 1), np.int64))[label, at] += count
    total = sum(counts.values(), np.zeros((2, STEPS + 1), np.int64))
    if total.sum(1).all():
        model.common_threshold = best_threshold(total)
    model.thresholds = {lang: best_threshold(own) for lang, own in counts.items() if own.sum(1).min() >= LEAST_ROWS}


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Train on at most ``sample_rows`` labelled documents, calibrate on all others.

    Training rows are taken in the order of a hash of their id, both labels
    alike; texts over ``SAMPLE_TEXT`` characters and those that no longer fit
    into ``sample_bytes`` are passed over.  A fifth of the labelled rows never
    trains.  Documents without a label, and labels without a document, are
    ignored; without any, every score and threshold is 0.5.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit("sample"), "doc_id")
    picked = None
    for label in (0, 1):
        part = (known.where(F.col("toxic") == label).withColumn("_order", order).where(F.pmod("_order", F.lit(5)) != 0)
                .orderBy("_order", "doc_id").limit(sample_rows // 2))
        picked = part if picked is None else picked.unionByName(part)
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_TEXT)
            .select("text", "toxic", "_order", "doc_id"))
    # One task trains on the sample, so the driver only ever holds the finished network.
    trained = (rows.repartition(1).sortWithinPartitions("_order", "doc_id").select("text", "toxic")
               .mapInArrow(partial(_train_on, sample_bytes), "model binary")).first()
    model = cloudpickle.loads(trained[0]) if trained else train([], np.empty(0))
    calibrate(model, documents, known.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_anti"))
    return model


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and ``toxic`` (by the language's threshold).

    Whole texts are scored; null texts score as empty ones.  Repeated rows get
    equal scores.  Columns already named like the new ones are replaced.
    """
    kept = documents.drop("toxicity_score", "toxic")
    shared = kept.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}" \
             ", toxicity_score double, toxic boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = cloudpickle.loads(shared.value)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                hashes, offsets = hash_words(batch.column("text"))
                slots = _slots(hashes)
                scores = np.array([_score(net, slots[a:b]) for a, b in zip(offsets, offsets[1:])], float)
                limits = np.array([net.threshold(x) for x in batch.column("lang").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(scores), pa.array(scores >= limits)],
                    names=[*batch.schema.names, "toxicity_score", "toxic"])

    return kept.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a network that saw no label of the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_documents(documents.select("doc_id", "text", "lang"), fit(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= 0.5).cast("int").alias("predicted"), "toxic")
