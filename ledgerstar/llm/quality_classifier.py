"""Score text quality from trusted good texts and unlabelled ones (positive-unlabelled learning).

Nobody labels all kinds of bad text. So the classifier learns from good texts and from the corpus as it is, of which an
estimated share is good. The risk on bad texts is that on the corpus less the good texts' part of it, and is kept from
falling below zero, which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.quality_rules import word_statistics
from ledgerstar.llm.scratch import stored
from ledgerstar.llm.word_blocks import Texts, byte_set, texts_of

#: Kinds of characters whose share of a text is a feature.
KINDS = np.stack([byte_set((0x41, 0x5A)), byte_set((0x61, 0x7A)), byte_set((0x30, 0x39)), byte_set((0x80, 0xFF)), byte_set((0x0A, 0x0A)),
                  *(byte_set((ord(c), ord(c))) for c in "!#$%&*|.,;:?/\\<>(){}[]@_=+-~^'\"")], axis=1).astype(float)


def surface_features(texts: Texts) -> np.ndarray:
    """Shares of character kinds, repetition and length: a row for each text."""
    size = np.diff(texts.offsets)
    places = np.repeat(np.arange(len(size)) * 256, size) + texts.data
    byte_counts = np.bincount(places, minlength=len(size) * 256).reshape(-1, 256)
    words, characters, _, lines, repeated = (x.astype(float) for x in word_statistics(texts))
    shares = np.sqrt(byte_counts @ KINDS / np.maximum(size, 1)[:, None])
    some = np.maximum(words, 1)
    return np.column_stack([shares, np.log1p(words) / 10, characters / some / 10, repeated / some, lines / some, words == 0])


def risk_sums(mixed: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss of taking every text for bad, its slope and its curvature, over all rows of ``mixed``."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size + size + 2)
        for batch in batches:
            rows = with_constant(batch.column(0).to_pylist())
            on_rows = rows @ weights
            chance = 1 / (1 + np.exp(-on_rows))
            curve = ((chance * (1 - chance))[:, None] * rows).T @ rows
            total += np.concatenate([[len(rows), np.logaddexp(0, on_rows).sum()], chance @ rows, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = mixed.select("features").mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.array([value for _, value in sorted(sums)])
    total = total[1:] / max(total[0], 1)
    return float(total[0]), total[1:size + 1], total[size + 1:].reshape(size, size)


def with_constant(features: list[bytes]) -> np.ndarray:
    """Stored features as rows of a matrix, with a last column of ones."""
    rows = np.frombuffer(b"".join(features), np.float32).reshape(len(features), -1)
    return np.hstack([rows.astype(float), np.ones((len(rows), 1))])


def fit_non_negative(good: np.ndarray, mixed: DataFrame, share: float, steps: int = 25, prior: float = 0.1) -> np.ndarray:
    """Weights of a logistic model (the last is the constant) that minimise the non-negative risk.

    ``good`` are trusted rows with their constant, ``mixed`` is a table of all rows. As long as the part of bad texts is
    above zero the risk curves upwards everywhere, so a few Newton steps lead to its least value, each with one pass over
    the table. A step that would raise the risk is halved; below zero the part of bad texts no longer lowers it. ``prior``
    holds the weights back as much as so many rows would, so rare kinds of bad texts count once the corpus has enough.
    """
    weights, middle, decay = np.zeros(good.shape[1]), good.mean(axis=0), prior / max(mixed.count(), 1)

    def measured(weights: np.ndarray):
        loss, slope, curve = risk_sums(mixed, weights)
        on_good = good @ weights
        bad_part = loss - share * np.logaddexp(0, on_good).mean()
        risk = share * np.logaddexp(0, -on_good).mean() + max(bad_part, 0) + decay / 2 * weights @ weights
        return risk, slope - share * middle + decay * weights, curve + decay * np.eye(len(weights))

    risk, slope, curve = measured(weights)
    change = -np.linalg.solve(curve, slope)
    for _ in range(steps):
        found = measured(weights + change)
        if found[0] > risk:
            change = change / 2
            continue
        gain, weights = risk - found[0], weights + change
        risk, slope, curve = found
        if gain < 1e-6:
            break
        change = -np.linalg.solve(curve, slope)
    return weights


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = 20_000) -> DataFrame:
    """Each document's probability of being good, from its text alone.

    Trusted texts are those with ``label`` 1 where ``learn_from``, a condition on the key, is true. The estimated share
    of good texts is that among the labels there. The fit reads about ``sample`` trusted texts, chosen by a hash of the key,
    and all texts as the unlabelled ones. Null and empty texts are scored as texts without words. Without any trusted text, all
    score a half. Repeated rows stay; an empty table gives an empty result.
    """
    kind = docs.schema[key].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in texts_of(batch.column(1)).blocks():
                rows = surface_features(texts).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array([x.tobytes() for x in rows], pa.binary())], ["key", "features"])

    measured = stored(docs.select(key, text).mapInArrow(measure, f"key {kind}, features binary"), "text_features")

    trusted = labels.where(learn_from & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    share = trusted.agg(F.avg((F.col("label") == 1).cast("int"))).first()[0]
    weights = None
    if share:
        rows = measured.join(trusted.where("label = 1"), "key", "left_semi")
        every = max(rows.count() // sample, 1)
        good = rows.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("features").toArrow().column(0).to_pylist()
        if good:
            weights = fit_non_negative(with_constant(good), measured, min(share, 0.999))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if shared.value is not None and batch.num_rows:
                scores = 1 / (1 + np.exp(-(with_constant(batch.column(1).to_pylist()) @ shared.value)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["key", "score"])

    return measured.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
