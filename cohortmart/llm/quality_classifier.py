"""A text classifier by compression: which of two dictionaries, of good or of bad texts, makes a text smaller.

Both dictionaries are built from labelled texts. A text is compressed in short pieces, so that the dictionary counts
throughout, once with each. The difference in size for each byte of text becomes a probability by a logistic curve
fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 1 << 16
PIECE_BYTES = 512


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float


def train(docs: DataFrame, labels: DataFrame, sample: int = 8_000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """A model from texts whose ids `labels` marks 1 (good) or 0 (bad).

    Fits on the driver, on at most `sample` texts: those of the labels with the smallest hash of their id, the same on every run. Half of
    them fill the dictionaries and half fit the curve. If one label is missing, every text gets the same score. NULL texts count as empty;
    of rows that repeat an id, one counts.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.xxhash64(id_col).alias("place"), F.col(id_col).alias("id"), F.col(label_col).alias("label")).orderBy("place", "id", "label").limit(sample)
    chosen = chosen.groupBy("id").agg(F.min("place").alias("place"), F.min("label").alias("label"))
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    rows = sorted(texts.groupBy("place", "id").agg(F.min("text"), F.min("label")).collect(), key=lambda r: r[:2])
    rows = [r[2:] for r in rows]
    texts, labels = [r[0].encode() for r in rows], np.array([r[1] for r in rows], dtype=float)
    good, bad = (_dictionary([t for t, y in zip(texts[::2], labels[::2]) if y == label]) for label in (1, 0))
    x = _differences(texts[1::2], good, bad)
    slope, intercept = _logistic_fit(x, labels[1::2])
    return QualityModel(good, bad, slope, intercept)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` with `score`, the probability from 0 to 1 that a text is good. A NULL or empty text gets the curve's middle.

    Only the text counts. Rows are scored alone, so repeated rows get equal scores. An existing `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        for texts in batches:
            x = _differences([(t or "").encode() for t in texts], m.good, m.bad)
            yield pd.Series(_curve(m.slope * x + m.intercept))

    return docs.withColumn("score", quality(text_col))


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes that the good dictionary saves over the bad one, for each byte of text."""
    sizes = []
    for content in (bad, good):
        dictionary = zstandard.ZstdCompressionDict(content)
        if content:
            dictionary.precompute_compress(level=3)
        packer = zstandard.ZstdCompressor(dict_data=dictionary, level=3, write_content_size=False)
        sizes.append([sum(len(packer.compress(p)) for p in _pieces(t)) for t in texts])
    lengths = np.array([max(1, len(t)) for t in texts], dtype=float)
    return (np.array(sizes[0], dtype=float) - np.array(sizes[1], dtype=float)) / lengths


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a small penalty that keeps separable data finite."""
    if len(set(y.tolist())) < 2:
        return 0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    design, weights, penalty = np.column_stack([x, np.ones_like(x)]), np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = _curve(design @ weights)
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + penalty, design.T @ (y - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])
