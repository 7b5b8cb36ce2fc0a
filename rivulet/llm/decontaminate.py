"""Benchmark passages in a corpus, found by winnowing.

A document is contaminated where it repeats ``WINDOW`` (10) consecutive words
of a benchmark item, or all words of a shorter item.

1. Every text is reduced to fingerprints: of the hashes of its runs of ``GRAM``
   words, the smallest one within each ten-word window.  A shared window has
   the same smallest hash on both sides, so no shared window is missed.
2. Documents whose fingerprints meet those of an item are candidates.
3. In the candidates, each meeting is extended word by word in both
   directions, and counts when the shared run has ten words.

Items of fewer than ten words are looked up whole.  Equal texts are examined
once.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved

WINDOW, GRAM = 10, 4
#: A table of at most this many narrow rows (some 10 MB) is sent to all executors; a larger one is shuffled.
SMALL_ROWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither letters nor digits.
_BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters and digits with ``A-Z`` in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _neighbours(values: Column, step: int, join) -> Column:
    """Join each element of an array with the one ``step`` places on; the last ``step`` elements go."""
    return _bound(values, lambda v: F.transform(F.slice(v, 1, F.greatest(F.size(v) - step, F.lit(0))),
                                                lambda x, i: join(x, F.get(v, i + step))))


def _grams(words: Column) -> Column:
    """The hash of the ``GRAM`` words from each place on."""
    return _neighbours(_neighbours(F.transform(words, lambda w: F.xxhash64(w)), 1, F.xxhash64), 2, F.xxhash64)


def _winnowed(grams: Column) -> Column:
    """The distinct smallest hashes of all windows."""
    for step in (1, 2, 3):
        grams = _neighbours(grams, step, F.least)
    return F.array_distinct(grams)


def _whole(words: Column, size: int) -> Column:
    """Hashes of the ``size`` words from each place on, for items of that length."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.lit(size), F.slice(words, i, size)))


def _if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def _equal(a: Column, b: Column) -> Column:
    """How many elements two arrays share from the start on."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")


def _around(array: str, place: str) -> tuple[Column, Column]:
    """The words before a fingerprint, nearest first, and those after it, as far as a window reaches."""
    reach, at = WINDOW - GRAM, F.col(place)
    return F.reverse(F.slice(array, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))), F.slice(array, at + GRAM + 1, reach)


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark passages in each document.

    ``items`` holds ``(item_id, text)``.  Returns one row per input row: the
    id, ``n_words``, ``n_hit`` (words inside a shared window) and ``item_ids``
    (sorted strings; items without an id count for ``n_hit`` only).  Texts
    without words have no hits.  Other input columns are ignored.
    """
    tests = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    tests = saved(tests.select("*", F.xxhash64("item_id", "words").alias("item"), _grams(F.col("words")).alias("grams")), "items")
    short = sorted(r[0] for r in tests.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    long_prints = tests.where(F.size("words") >= WINDOW).select("item", _winnowed(F.col("grams")).alias("prints"), F.posexplode("grams").alias("item_place", "print"))
    long_prints = long_prints.where(F.array_contains("prints", F.col("print"))).select("print", "item", "item_place")
    whole = [tests.where(F.size("words") == n).select(F.get(_whole(F.col("words"), n), F.lit(0)).alias("print"), "item", F.lit(-n).alias("item_place"))
             for n in short]
    known = long_prints
    for part in whole:
        known = known.union(part)
    known = _if_small(saved(known, "prints"))

    text = docs.select(F.col(id_col), F.md5(F.coalesce(text_col, F.lit("")).cast("binary")).alias("text_key"), F.col(text_col).alias("text"))
    marked = text.select(id_col, "text_key", _bound(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.concat(_winnowed(_grams(w)), *[_whole(w, n) for n in short]).alias("prints"))).alias("m"))
    marked = saved(marked, "marked").select(id_col, "text_key", "m.n_words", "m.prints")
    met = marked.select("text_key", F.explode("prints").alias("print")).join(known.select("print"), "print", "left_semi")
    met = _if_small(saved(met.select("text_key").distinct(), "met"))

    suspects = text.join(met, "text_key", "left_semi").groupBy("text_key").agg(F.any_value("text").alias("text"))
    suspects = saved(suspects.select("text_key", words(F.col("text")).alias("words")), "suspects")
    places = suspects.select("text_key", F.posexplode(_grams(F.col("words"))).alias("place", "print"))
    for n in short:
        places = places.union(suspects.select("text_key", F.posexplode(_whole(F.col("words"), n))))
    hits = places.join(known, "print").select("text_key", "place", "item", "item_place")
    # A hit takes only the words around it along, never its whole text.
    before, after = _around("words", "place")
    run = F.when(F.col("item_place") < 0, F.slice("words", F.col("place") + 1, F.greatest(-F.col("item_place"), F.lit(0))))
    hits = hits.join(suspects, "text_key").select(
        "text_key", "place", "item", "item_place", before.alias("before"), after.alias("after"), run.alias("run"))
    hits = hits.join(tests.select("item", "item_id", F.col("words").alias("item_words")), "item")
    item_before, item_after = _around("item_words", "item_place")
    found = hits.where("item_place >= 0").select(
        "text_key", "item", "item_id", "place", _equal(F.col("before"), item_before).alias("left"), _equal(F.col("after"), item_after).alias("right"))
    spans = found.where(F.col("left") + GRAM + F.col("right") >= WINDOW).select(
        "text_key", "item_id", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + GRAM + F.col("right")).alias("stop"))
    exact = hits.where("item_place < 0").where(F.col("run") == F.col("item_words"))
    spans = spans.union(exact.select("text_key", "item_id", "place", F.col("place") + F.size("item_words"))) if short else spans
    spans = saved(spans.distinct(), "spans")
    hit = spans.select("text_key", F.explode(F.sequence("start", F.col("stop") - 1)).alias("place")).distinct()
    hit = hit.groupBy("text_key").agg(F.count("*").alias("n_hit"))
    named = spans.select("text_key", F.col("item_id").cast("string").alias("item_id")).distinct()
    named = named.groupBy("text_key").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    found = _if_small(saved(hit.join(named, "text_key"), "found"))
    return marked.drop("prints").join(found, "text_key", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
