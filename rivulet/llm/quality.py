"""Quality of texts: histogram gradient-boosted trees over statistics of each text.

The statistics describe form, not content: lengths, shares of character
classes, repeated words and lines.  Each is cut into at most ``BINS`` ranges
with about equal numbers of training rows, and every tree is grown level by
level from sums of gradients per range.  The fitted trees are complete binary
trees in flat arrays, which all rows of a batch walk down together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_blocks import LINE_BYTES, blocks, hashed_runs, owners, text_buffer

TREES, DEPTH, RATE, BINS = 80, 4, 0.15, 64
#: L2 penalty on leaf values and least number of rows in a leaf.
PENALTY, LEAST = 1.0, 20

_BYTES = np.arange(256)


def _members(characters: bytes) -> np.ndarray:
    return np.isin(_BYTES, np.frombuffer(characters, np.uint8))


#: Character classes whose shares of a text are statistics.
CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": _members(b" \t\r\n"),
    "line_end": _BYTES == 10,
    "stop": _members(b".?"),
    "comma": _members(b",;:"),
    "shout": _BYTES == 33,
    "bar": _BYTES == 124,
    "symbol": _members(b"#$%&*+<=>@^_~\\/{}[]"),
    "beyond_ascii": _BYTES >= 128,
}
STATISTICS = ["log_words", "word_length", "longest_word", "distinct_words", "repeated_neighbours", "distinct_lines",
              "bytes_per_line", *CLASSES]
_CODES = np.array([next((i + 1 for i, m in enumerate(CLASSES.values()) if m[b]), 0) for b in range(256)], np.int64)


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each text has."""
    keyed = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.append(True, keyed[1:] != keyed[:-1])[:len(keyed)]
    return np.bincount((keyed[new] >> np.uint64(44)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; an empty text has zeros."""
    raw, where = text_buffer(texts)
    n, size = len(texts), np.maximum(np.diff(where), 1)
    words, firsts, lengths = hashed_runs(raw, where)
    owner, count = owners(firsts), np.maximum(np.diff(firsts), 1)
    lines, line_firsts, _ = hashed_runs(raw, where, LINE_BYTES)
    n_lines = np.maximum(np.diff(line_firsts), 1)
    longest = np.zeros(n)
    np.maximum.at(longest, owner, lengths)
    again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    columns = [np.log1p(np.diff(firsts)), np.bincount(owner, lengths, n) / count, longest, _distinct(words, owner, n) / count,
               np.bincount(owner[1:][again], minlength=n) / count, _distinct(lines, owners(line_firsts), n) / n_lines,
               np.diff(where) / n_lines]
    kinds = len(CLASSES) + 1
    text_of = np.repeat(np.arange(n), np.diff(where))
    shares = np.bincount(text_of * kinds + _CODES[raw], minlength=n * kinds).reshape(n, kinds)[:, 1:] / size[:, None]
    return np.column_stack([*columns, shares]).astype(np.float32)


@dataclass
class Model:
    """Trees as rows: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``, the last level holds the values."""

    start: float
    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for column, limit, value in zip(self.column, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, column[node]] > limit[node])
            total += value[node - len(column)]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Fit the trees to the logistic loss; labels of one kind only, or none, give a constant score."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(mean / (1 - mean)))
    shape = (TREES if 0 < labels.sum() < len(labels) else 0)
    model = Model(start, np.zeros((shape, inner), np.int64), np.full((shape, inner), np.inf, np.float32), np.zeros((shape, leaves)))
    if not shape:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in rows.T]
    binned = np.column_stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)])
    width = rows.shape[1]
    cells = binned + np.arange(width) * BINS
    total = np.full(len(rows), start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            sums = [np.bincount(at, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                    for x in (slope, bend, np.ones(len(rows)))]
            (g, h, n), (all_g, all_h, all_n) = sums, (x[:, :, -1:] for x in sums)
            gain = g**2 / (h + PENALTY) + (all_g - g)**2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
            gain[(n < LEAST) | (all_n - n < LEAST)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(nodes, -1).max(axis=1) > 1e-9):
                column, cut = divmod(int(best[i]), BINS)
                model.column[tree, first + i], model.limit[tree, first + i] = column, cuts[column][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.column[tree][node]] > model.limit[tree][node])
        leaf = node - inner
        model.value[tree] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + PENALTY)
        total += model.value[tree][leaf]
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        rows = statistics(batch.column(0))
        offsets = pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32))
        yield pa.record_batch([pa.ListArray.from_arrays(offsets, pa.array(rows.ravel())), batch.column(1)], ["statistics", "label"])


def fit(training: DataFrame) -> Model:
    """Fit on ``(text, label)`` rows; their number is bounded by the caller, and only their statistics reach the driver."""
    found = training.select("text", F.col("label").cast("int")).mapInArrow(_measure, "statistics array<float>, label int").toPandas()
    rows = np.array(found["statistics"].tolist(), np.float32).reshape(len(found), len(STATISTICS))
    return train(rows, found["label"].to_numpy(np.float64))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and quality ``score`` (0 to 1) of every row.

    Null texts count as empty.  Other input columns are ignored; repeated rows
    are scored each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.record_batch([batch.column(0), pa.array(model.predict(statistics(batch.column(1))))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def good(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose ``text`` scores at least ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(model.predict(statistics(texts)) >= threshold))

    return docs.mapInArrow(run, docs.schema)
