"""Spelling variants: words that differ by one letter from a much more frequent word.

All pairs of words with exactly one inserted, deleted or replaced letter are
found with bitsets.  For a block of words, every (position, letter) has a bitset
of the words with that letter there.  Reading a word letter by letter, one set
keeps the words that agree so far, and three sets those with one letter replaced,
one more or one less, for which the bitsets of the same, the next and the previous
position are taken.  Each step works on 64 words of the block at a time, and on
all words being looked up at once.

Two words so near, the shorter with ``s`` letters, agree in their first or in
their last ``s // 2`` letters.  Only words that share such a half meet in a block.
A half shared by more words than a block takes is dealt over several blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved

#: Words of a block, about.
BLOCK = 2048
LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_runs(text: Column) -> Column:
    """The runs of letters of a text, in order, with ``A-Z`` in lower case; none for null."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(LETTERS), 0), F.array().cast("array<string>"))


class _Positions:
    """For each position, the bitsets of a block's words by letter, made as they are asked for."""

    def __init__(self, codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray, alphabet: int):
        self.codes, self.begins, self.lengths, self.alphabet, self.held = codes, begins, lengths, alphabet, {}

    def longer(self, position: int) -> np.ndarray:
        return self._packed(self.lengths > position)

    def letters(self, position: int) -> np.ndarray:
        if position not in self.held:
            self.held.pop(position - 3, None)
            table = np.zeros((self.alphabet, len(self.lengths)), bool)
            if position >= 0:
                there = np.flatnonzero(self.lengths > position)
                table[self.codes[self.begins[there] + position], there] = True
            self.held[position] = self._packed(table)
        return self.held[position]

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        spare = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
        return np.packbits(np.pad(bits, spare), axis=-1, bitorder="little").view(np.uint64)


def near_pairs(words: list[str], held: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of ``words`` that are one letter apart: the first among ``asks``, the second among ``held``."""
    lengths = np.array([len(w) for w in words], np.int64)
    letters, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    begins = np.cumsum(lengths) - lengths
    block = _Positions(codes, begins[held], lengths[held], len(letters))
    asks = asks[np.argsort(-lengths[asks], kind="stable")]
    size = lengths[asks]
    same = np.repeat(block.longer(-1)[None], len(asks), 0)
    swapped, less, more = np.zeros_like(same), np.zeros_like(same), same & block.longer(0)
    found = []
    for i in range(int(size[0]) + 1 if len(asks) else 0):
        ended = slice(int(np.searchsorted(-size, -i, "left")), len(same))
        if ended.start < ended.stop:
            over = [~block.longer(i + k) & (block.longer(i + k - 1)) for k in (-1, 0, 1)]
            hits = (less[ended] & over[0]) | (swapped[ended] & over[1]) | (more[ended] & over[2])
            who, where = np.nonzero(np.unpackbits(hits.view(np.uint8), axis=1, count=len(held), bitorder="little"))
            found.append((asks[ended][who], held[where]))
            same, swapped, less, more = (x[:ended.start] for x in (same, swapped, less, more))
        if not len(same):
            break
        letter = codes[begins[asks[:len(same)]] + i]
        here = block.letters(i)[letter]
        less = (less & block.letters(i - 1)[letter]) | same
        swapped = (swapped & here) | (same & block.longer(i) & ~here)
        same = same & here
        more = (more & block.letters(i + 1)[letter]) | (same & block.longer(i + 1))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _near(rows: int) -> Callable[[pa.Table], pa.Table]:
    def near(group: pa.Table) -> pa.Table:
        words = group["word"].to_pylist()
        held, asks = (np.flatnonzero(group[x].to_numpy()) for x in ("held", "asks"))
        pairs = [near_pairs(words, held, asks[i:i + rows]) for i in range(0, len(asks), rows)] if len(held) else []
        a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        same_half = group["half"].to_numpy()
        a, b = a[same_half[a] == same_half[b]], b[same_half[a] == same_half[b]]
        return pa.table({"word": pc.take(group["word"], pa.array(a)), "near": pc.take(group["word"], pa.array(b)),
                         "near_n": pc.take(group["n"], pa.array(b))})
    return near


def near_words(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs ``(word, near, near_n)`` of distinct words of ``vocabulary`` (``word``, ``n``) that are one letter apart, in both directions."""
    size = F.length("word")
    halves = [F.when(s > 1, F.xxhash64(F.lit(side), s, cut(F.col("word"), (s / 2).cast("int"))))
              for s in (size - 1, size) for side, cut in (("head", F.left), ("tail", F.right))]
    placed = vocabulary.select("word", "n", F.explode(F.array_compact(F.array(*halves))).alias("half"))
    shared = saved(placed.groupBy("half").agg(F.count("*").alias("members")).where("members > 1"), "word_halves")
    total = shared.agg(F.sum("members")).first()[0] or 0
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    cells = F.array_distinct(F.concat(F.transform(every, lambda x: F.struct(own.alias("a"), x.alias("b"))),
                                      F.transform(every, lambda x: F.struct(x.alias("a"), own.alias("b")))))
    rows = placed.join(shared, "half").withColumn("parts", F.ceil(F.col("members") / block).cast("int"))
    rows = rows.select("word", "n", "half", F.pmod("half", F.lit(math.ceil(total / block) or 1)).alias("block"), own.alias("own"), F.explode(cells).alias("cell"))
    rows = rows.select("word", "n", "half", "block", "cell.a", "cell.b", (F.col("cell.a") == F.col("own")).alias("asks"),
                       (F.col("cell.b") == F.col("own")).alias("held"))
    return rows.groupBy("block", "a", "b").applyInArrow(_near(2 * block), "word string, near string, near_n long").distinct()


def variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of a corpus, each with the word it is probably a variant of.

    ``words`` has a row per occurrence with a column ``word`` (see
    :func:`word_runs`); null words count as none, other columns are ignored.
    Returns a row per word of at least ``min_letters`` letters that occurs ``min_count`` times: ``word``, ``n``
    (its occurrences), ``n_near`` (how many such words are one letter apart),
    ``form`` (the most frequent of these, of equals the first in code-point order,
    if it occurs at least ``ratio`` times as often, a number above 1; else null),
    ``form_n`` and ``root`` (the end of the chain of forms, the word itself if it
    has none).
    """
    each = words.select("word").where(F.length("word") >= min_letters)
    vocabulary = saved(each.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    much = -F.col("best.less") >= ratio * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(much, F.col("best.near")).alias("form"),
        F.when(much, -F.col("best.less")).alias("form_n"))
    found = saved(found, "variants")
    most = found.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(most / min_count, 1), ratio)
    ends = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 2))):  # each round doubles the steps taken; a chain grows by the ratio at each of its steps
        ends = saved(ends, "roots")
        after = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = ends.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
