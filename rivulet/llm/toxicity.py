"""Toxicity of texts: logistic regression on word n-grams and skip-grams, fitted by FTRL-proximal.

Single words, neighbouring pairs and pairs with one or two words between them
are hashed into ``2**BITS`` features; a text has a feature or not, however
often it occurs.  The fit goes through a bounded set of labelled texts a few
times.  Every feature has a learning rate of its own,
and the L1 term keeps the weight of a feature at zero until the evidence
outgrows it, so the fitted model is a short list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_blocks import blocks, hashed_runs, mix, owners, text_buffer

BITS = 22
ALPHA, BETA, L1, PASSES = 3.0, 1.0, 8.0, 6
#: A feature counts once three training texts, and one in a thousand, have it.
LEAST, LEAST_SHARE = 3, 0.001


@dataclass
class Model:
    """Weights of the features that have one; feature 0 is the constant term."""

    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights
        return table


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text and the text each belongs to, sorted by text."""
    words, firsts, _ = hashed_runs(*text_buffer(texts))
    owner = owners(firsts)
    found, of = [words], [owner]
    for gap in (1, 2, 3):
        together = owner[gap:] == owner[:-gap]
        found.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[together])
        of.append(owner[gap:][together])
    keyed = np.concatenate(of) << BITS | (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    keyed = np.sort(keyed)
    keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])[:len(keyed)]]
    at, owner = keyed & ((1 << BITS) - 1), keyed >> BITS
    return at[at > 0], owner[at > 0]


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels, seen = [], [], np.zeros(1 << BITS, np.int32)
    for batch in blocks(batches):
        found, owner = features(batch.column(0))
        np.add.at(seen, found, 1)
        texts += np.split(found.astype(np.int32), np.searchsorted(owner, np.arange(1, batch.num_rows)))
        labels += batch.column(1).to_pylist()
    least = max(LEAST, LEAST_SHARE * len(texts))
    texts = [np.append(0, x[seen[x] >= least]) for x in texts]
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1 * (at != 0), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA)

    for turn in range(PASSES):
        for i in np.random.default_rng(turn).permutation(len(texts)):
            at = texts[i]
            old = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(old.sum(), -35, 35))) - labels[i]
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * old
            n[at] = squares
    at = np.flatnonzero(z)
    fitted = weights(at)
    at, fitted = at[fitted != 0], fitted[fitted != 0]
    yield pa.record_batch([pa.array(at), pa.array(fitted)], ["feature", "weight"])


def fit(training: DataFrame) -> Model:
    """Fit on ``(text, label)`` rows in one partition; without rows every score is 0.5."""
    found = training.select("text", F.col("label").cast("int")).mapInArrow(_fit, "feature long, weight double").toPandas()
    return Model(found["feature"].to_numpy(), found["weight"].to_numpy())


def scores(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    found, owner = features(texts)
    total = table[0] + np.bincount(owner, table[found], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and toxicity ``score`` (0 to 1) of every row.

    A text without words, null included, gets the score of the constant term.
    Other input columns are ignored; repeated rows are scored each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.dense()
        for batch in blocks(batches):
            yield pa.record_batch([batch.column(0), pa.array(scores(batch.column(1), table))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def clean(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose ``text`` scores below ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.dense()
        for batch in blocks(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(scores(texts, table) < threshold))

    return docs.mapInArrow(run, docs.schema)
