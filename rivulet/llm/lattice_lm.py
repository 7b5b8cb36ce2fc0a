"""Language-model scores of texts from all ways to cut their words into subwords.

The pieces of an existing vocabulary, weighted by its scores, span a lattice
over every word: pieces marked as word-initial may begin it, the others
continue it, and a stop ends it.  The probability of a word is the sum over
all paths, computed by a forward recursion in log space.  The corpus then
refines the weights (expectation maximisation over its distinct words) and
adds one more path for each word it has seen, the word as a whole, with the
word's own frequency.  A constant taken off every count pays for the subword
paths, so that the probabilities of all texts sum to at most one.

Texts come in kinds, such as languages.  Each kind has word frequencies of its
own, which fall back on the model above in the same way, and the probability
of a text is its mean over all kinds: its own kind need not be known.

Words that make up more than one in ``COMMON`` tokens, at most that many, are
scored from a table sent to all executors; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved
from rivulet.llm.text_blocks import blocks, text_buffer

COMMON = 300_000
ROUNDS = 2
#: Counting tasks hand on their counts whenever they hold this many words.
HELD_WORDS = 500_000
#: The arcs of longer words are found anew when needed, so that memory doesn't grow with a word's pieces.
HELD_LETTERS = 2_000
#: The most frequent kinds of text have frequencies of their own, all others share one set.
KINDS = 8

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STOP = ""
#: The sorted hashes of pieces, their log weights, and which leading 20 bits occur among the hashes.
Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]


def _hash(piece: str) -> int:
    total = 0
    for letter in piece:
        total = (total * int(_BASE) + ord(letter) + 1) & 0xFFFFFFFFFFFFFFFF
    return total


def piece_weights(pieces: Iterable[tuple[str, float]], mark: str = "▁") -> tuple[Pieces, Pieces]:
    """Initial and continuing pieces with log weights from ``(piece, score)``.

    The scores of a vocabulary that only ranks its pieces (0, -1, -2, ...) are
    read as ranks: a piece weighs the inverse of its rank.  Letters that are no
    piece of their own share the weight of the rarest piece.
    """
    sides: tuple[dict[int, float], dict[int, float]] = {}, {_hash(_STOP): 1.0}
    for piece, score in pieces:
        if mark not in piece[1:]:
            sides[piece[:1] != mark][_hash(piece.removeprefix(mark))] = 1 / (1 - min(score, 0))
    sides[0].setdefault(_hash(""), 1e-3)
    return tuple(_normal(np.array(sorted(side), np.uint64), np.array([side[k] for k in sorted(side)])) for side in sides)


def _normal(keys: np.ndarray, weights: np.ndarray) -> Pieces:
    leading = np.zeros(1 << 20, bool)
    leading[keys >> np.uint64(44)] = True
    return keys, np.log(weights / weights.sum()), leading


def _find(pieces: Pieces, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are pieces, and the places of these pieces."""
    keys, _, leading = pieces
    rows = np.flatnonzero(leading[hashes >> np.uint64(44)])
    at = np.minimum(np.searchsorted(keys, hashes[rows]), len(keys) - 1)
    known = keys[at] == hashes[rows]
    return rows[known], at[known]


class Lattice:
    """The subword lattices of words of one length, given as rows of code points.

    An arc is an end, the words that have it, and the side and places of its
    pieces.  Arcs are listed by start, -1 for the beginning of the word.
    """

    def __init__(self, letters: np.ndarray, first: Pieces, later: Pieces, longest: int):
        self.n, self.size = letters.shape
        self.sides, self.weights, self.longest = (first, later), (first[1], later[1]), longest
        self.codes = letters.astype(np.uint64) + np.uint64(1)
        self.rare = later[1].min() - np.log(1 << 17)
        self.stop = int(_find(later, np.array([_hash(_STOP)], np.uint64))[1][0])
        self.empty = int(_find(first, np.zeros(1, np.uint64))[1][0])
        self.held: dict[int, list] = {}

    def arcs(self, start: int) -> list[tuple[int, np.ndarray, int, np.ndarray | None]]:
        if start in self.held:
            return self.held[start]
        side, total = int(start >= 0), np.zeros(self.n, np.uint64)
        found = [] if side else [(0, np.arange(self.n), 0, np.full(self.n, self.empty))]
        begin = max(start, 0)
        for end in range(begin + 1, min(begin + self.longest, self.size) + 1):
            total = total * _BASE + self.codes[:, end - 1]
            rows, places = _find(self.sides[side], total)
            if len(rows):
                found.append((end, rows, side, places))
            if side and end == start + 1 and len(rows) < self.n:
                found.append((end, np.setdiff1d(np.arange(self.n), rows, assume_unique=True), 1, None))
        if self.size <= HELD_LETTERS:
            self.held[start] = found
        return found

    def _weight(self, side: int, places: np.ndarray | None) -> np.ndarray | float:
        return self.rare if places is None else self.weights[side][places]

    def forward(self) -> np.ndarray:
        """Log weight of all paths from the beginning to each place; the last row is the whole word's, stop included."""
        total = np.full((self.size + 2, self.n), -np.inf)
        for start in range(-1, self.size):
            for end, rows, side, places in self.arcs(start):
                here = self._weight(side, places) + (total[start, rows] if start >= 0 else 0)
                total[end, rows] = np.logaddexp(total[end, rows], here)
        total[-1] = total[-2] + self.weights[1][self.stop]
        return total

    def expected(self, counts: tuple[np.ndarray, np.ndarray]) -> None:
        """Add how often each piece is expected in the words."""
        ahead, behind = self.forward(), np.full((self.size + 1, self.n), -np.inf)
        behind[-1] = self.weights[1][self.stop]
        for start in reversed(range(-1, self.size)):
            for end, rows, side, places in self.arcs(start):
                onward = self._weight(side, places) + behind[end, rows]
                if places is not None:
                    share = np.exp(onward + (ahead[start, rows] if start >= 0 else 0) - ahead[-1, rows])
                    counts[side][:] += np.bincount(places, share, len(counts[side]))
                if start >= 0:
                    behind[start, rows] = np.logaddexp(behind[start, rows], onward)
        counts[1][self.stop] += self.n


def lattices(words: list[str], first: Pieces, later: Pieces, longest: int) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Lattices of all words, by length, with the places of the words in the list."""
    lengths = np.array([len(w) for w in words])
    for size in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == size)
        for part in np.array_split(places, -(-len(places) * int(size) // 200_000)):
            text = "".join([words[i] for i in part]).encode("utf-32-le")
            yield part, Lattice(np.frombuffer(text, "<u4").reshape(len(part), size), first, later, longest)


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Join batches until they hold ``rows`` words, so that each length has many words to work on at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _count(kinds: int):
    """Counts of the words, and of the ends under the empty word, for each kind learnt from and for all other texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter() for _ in range(kinds + 1)]

        def flush():
            words = list(set().union(*seen))
            counts = [pa.array([c[w] for w in words], pa.int64()) for c in seen]
            for c in seen:
                c.clear()
            return pa.record_batch([pa.array(words, pa.binary()).cast(pa.string()), *counts], ["word", *_counts(kinds), "unread"])

        for batch in blocks(batches):
            raw, where = text_buffer(batch.column(0))
            text = raw.tobytes().lower()
            for start, stop, kind in zip(where[:-1], where[1:], batch.column(1).to_pylist()):
                seen[kind].update(text[start:stop].split())
                seen[kind][b""] += 1
            if sum(map(len, seen)) > HELD_WORDS:
                yield flush()
        yield flush()
    return run


def _counts(kinds: int) -> list[str]:
    return [f"c{i}" for i in range(kinds)]


def _kind_numbers(rows: DataFrame) -> tuple[Column, int]:
    """The number of each row's kind, and how many numbers there are."""
    found = rows.where("learnt").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(KINDS - 1).collect()
    number = F.lit(len(found))
    for i, row in enumerate(found):
        number = F.when(F.col("kind").eqNullSafe(F.lit(row["kind"])), i).otherwise(number)
    return number.cast("int"), len(found) + 1


def _taken(once: int, twice: int) -> float:
    """What to take off every count, from the numbers of words seen once and twice."""
    return once / (once + 2 * twice) if once and twice else 0.5


def _refined(words: DataFrame, first: Pieces, later: Pieces, longest: int) -> tuple[Pieces, Pieces]:
    """One round of expectation maximisation over distinct words; every piece keeps a small weight."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(first[0])), np.zeros(len(later[0]))
        for batch in _gathered(batches):
            for _, lattice in lattices(batch.column(0).to_pylist(), first, later, longest):
                lattice.expected(counts)
        both = np.concatenate(counts)
        used = np.flatnonzero(both)
        yield pa.record_batch([pa.array(used), pa.array(both[used])], ["piece", "n"])

    found = words.select("word").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(len(first[0]) + len(later[0]), 0.01)
    counts[found["piece"].to_numpy(np.int64)] += found["n"].to_numpy()
    return _normal(first[0], counts[:len(first[0])]), _normal(later[0], counts[len(first[0]):])


def score(docs: DataFrame, pieces: Iterable[tuple[str, float]], learn: Column, kind: Column | None = None,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``learn`` holds.

    ``kind`` names the kind of a text that is learnt from (null is a kind, too);
    scoring doesn't look at it.  ``A-Z`` are lower-cased; the tokens of a text are its words, cut at white
    space, and one end.  Returns one row per input row: the id, ``learnt``
    (whether the row was learnt from), ``n_tokens``, ``n_known`` (tokens seen
    in learning), ``train_tokens`` (all tokens learnt from), ``base_score``
    (token frequencies with 0.5 added to each count) and ``score``.  A null
    text is empty: it has only its end.  Other input columns are ignored.
    """
    pieces = list(pieces)
    longest = max(len(p) for p, _ in pieces)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"),
                       (F.lit(None) if kind is None else kind).cast("string").alias("kind"))
    number, kinds = _kind_numbers(rows)
    counts = _counts(kinds)
    counted = rows.select("text", F.when(F.col("learnt"), number).otherwise(kinds).alias("kind"))
    counted = counted.mapInArrow(_count(kinds), f"word string, {', '.join(c + ' long' for c in counts)}, unread long")
    sums = counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in (*counts, "unread")])
    words = saved(sums.withColumn("c", sum(map(F.col, counts[1:]), F.col(counts[0]))), "words")
    known = F.col("c") > 0
    totals = words.agg(F.sum(F.col("c") + F.col("unread")), *[
        f for c in ("c", *counts) for f in (F.sum(c), F.count_if(F.col(c) > 0), F.count_if(F.col(c) == 1), F.count_if(F.col(c) == 2))]).first()
    tokens, (n, v, once, twice), *of_kind = totals[0] or 0, *([x or 0 for x in totals[i:i + 4]] for i in range(1, len(totals), 4))
    ends = np.array([(words.where("word = ''").select(*counts).first() or [0] * kinds)], np.float64)[0] + 0.5
    shares = ends / ends.sum()
    first, later = piece_weights(pieces)
    for _ in range(ROUNDS):
        first, later = _refined(words.where(known & (F.col("word") != "")), first, later, longest)
    taken = _taken(once, twice)
    # One more end than was seen, so that an end is possible before anything has been learnt.
    total, subwords = n + 1, (taken * v / (n + 1) if n else 1.0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            spelt, (word, c, _, *by_kind) = np.full(batch.num_rows, -np.inf), batch.columns
            c = c.to_numpy()
            for places, lattice in lattices(word.to_pylist(), first, later, longest):
                spelt[places] = lattice.forward()[-1]
            end = np.array(word.to_pylist(), object) == ""
            with np.errstate(divide="ignore"):
                overall = np.logaddexp(np.log((np.maximum(c - taken, 0) + end) / total), np.log(subwords) + spelt)
                scores = []
                for count, (size, distinct, *rare) in zip(by_kind, of_kind):
                    off = _taken(*rare)
                    own = np.log(np.maximum(count.to_numpy() - off, 0) / max(size, 1))
                    scores.append(pa.array(np.logaddexp(own, np.log(off * distinct / size if size else 1.0) + overall) / np.log(10)))
            base = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
            yield pa.record_batch([word, batch.column(2), pa.array((c > 0).astype(np.int64)), pa.array(base), *scores],
                                  ["word", "n", *measures])

    measures = ["known", "base", *[f"s{i}" for i in range(kinds)]]
    doubles = ", ".join(f"{m} double" for m in measures[1:])
    weighed = words.select("word", "c", (F.col("c") + F.col("unread")).alias("n"), *counts)
    weighed = saved(weighed.mapInArrow(weigh, f"word string, n long, known long, {doubles}"), "weighed")
    common = weighed.where(F.col("n") * COMMON > tokens).toPandas()
    places = {word.encode(): i for i, word in enumerate(common["word"])}
    values = common[measures].to_numpy(np.float64)
    end = np.array(weighed.where("word = ''").select(*measures).first() or [0.0] * len(measures), np.float64)
    table = docs.sparkSession.sparkContext.broadcast((places, values, end))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values, end = table.value
        for batch in blocks(batches):
            raw, where = text_buffer(batch.column(1))
            text, sums, sizes, rest = raw.tobytes().lower(), [], [], []
            for start, stop in zip(where[:-1], where[1:]):
                tokens = text[start:stop].split()
                found = list(map(places.get, tokens))
                rest.append([w for w, i in zip(tokens, found) if i is None])
                sums.append(values[[i for i in found if i is not None]].sum(axis=0) + end)
                sizes.append(len(tokens) + 1)
            sums = np.array(sums)
            rare = pa.array(rest, pa.list_(pa.binary()))
            rare = pa.ListArray.from_arrays(rare.offsets, rare.values.cast(pa.string()))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), *map(pa.array, sums.T), rare],
                                  ["id", "learnt", "n_tokens", *measures, "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    read_rows = rows.drop("kind").mapInArrow(
        read, f"id {id_type}, learnt boolean, n_tokens long, known double, {doubles}, rare array<string>")
    texts = saved(read_rows.withColumn("row", F.monotonically_increasing_id()), "texts")
    others = texts.select("row", F.explode("rare").alias("word")).join(weighed.drop("n"), "word")
    others = others.groupBy("row").agg(*[F.sum(m).alias(f"more_{m}") for m in measures])
    total_of = {m: F.col(m) + F.coalesce(f"more_{m}", F.lit(0)) for m in measures}
    summed = texts.drop("rare").join(others, "row", "left").select("id", "learnt", "n_tokens", *[c.alias(m) for m, c in total_of.items()])
    best = F.array_max(F.array(*measures[2:]))
    mean = sum(F.lit(float(share)) * F.pow(F.lit(10.0), F.col(m) - best) for share, m in zip(shares, measures[2:]))
    return summed.select(F.col("id").alias(id_col), "learnt", "n_tokens", F.col("known").cast("long").alias("n_known"),
                         F.lit(n).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), (best + F.log10(mean)).alias("score"))
