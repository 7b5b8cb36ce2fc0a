"""Near-duplicate texts by weighted MinHash, banding and exact verification.

A text is the set of its runs of five words, weighted by ``1 + ln(count)``.
Two texts are near-duplicates when the probability Jaccard similarity of
these sets is at least the threshold (0.8).  Equal word sequences count once
throughout, however many documents carry them.

1. Every text gets a ProbMinHash signature, cut into bands; texts that agree
   in a band share a bucket.  With 25 bands of 5 values, a pair of similarity
   0.8 shares none in 1 of 20,000 cases.
2. In a bucket of up to ``SMALL`` texts, all pairs are candidates.  In a larger
   one, every text is paired with the bucket's most central text, the one with
   the most company over all bands; near copies of one original meet in it.
3. Candidates are compared exactly, word run by word run; linked texts form classes.
4. Where a large bucket still holds texts of several classes, those outside its
   largest class are compared with all its texts, in blocks of bounded size.
   So texts of a bucket end up in different classes only if no link joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.prob_minhash import signatures, similarity
from rivulet.llm.storage import saved
from rivulet.llm.text_blocks import blocks, hashed_runs, mix, shingle_counts, text_buffer

WORDS = 5
BANDS, ROWS = 25, 5
SMALL = 16
#: Texts of a large bucket are compared in blocks of about this many bytes on each side.
PART_BYTES = 1 << 20
#: Texts compared with one text in a part.
PART_TEXTS = 256


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs, owners and weights, and a 128-bit digest of each text's words (zero without words)."""
    hashes, firsts, _ = hashed_runs(*text_buffer(texts))
    elements, owner, counts = shingle_counts(hashes, firsts, WORDS)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(firsts[:-1], np.diff(firsts)).astype(np.uint64)
    digest = np.zeros((len(texts), 2), np.uint64)
    full = np.flatnonzero(np.diff(firsts))
    for i in range(2) if len(full) else ():
        digest[full, i] = np.add.reduceat(mix(hashes + mix(place * np.uint64(2) + np.uint64(i))), firsts[full])
    return elements, owner, 1 + np.log(counts), digest


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        elements, owner, weights, digest = _shingles(batch.column(1))
        signature = signatures(elements, weights, owner, batch.num_rows, BANDS * ROWS)
        signature = signature.reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (batch.num_rows, BANDS))
        for i in range(ROWS):
            keys = mix(keys * np.uint64(3) + signature[:, :, i])
        empty = ~digest.any(axis=1)
        offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
        yield pa.record_batch([
            batch.column(0),
            pa.array(digest[:, 0].view(np.int64), mask=empty),
            pa.array(digest[:, 1].view(np.int64), mask=empty),
            pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64))),
            pa.array(np.diff(text_buffer(batch.column(1))[1])),
        ], ["id", "key", "key2", "bands", "size"])


def _verify(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between texts and the hub that came before them; only the shingles of one hub are held."""
        part, hubs = None, []
        for batch in blocks(batches):
            elements, owner, weights, _ = _shingles(batch["text"])
            begins = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            links = []
            for i, (hub, number, is_hub) in enumerate(zip(*(batch[x].to_pylist() for x in ("hub", "part", "is_hub")))):
                own = elements[begins[i]:begins[i + 1]], weights[begins[i]:begins[i + 1]]
                if (hub, number) != part:
                    part, hubs = (hub, number), []
                if is_hub:  # an id that is repeated may have several texts
                    hubs.append(tuple(x.copy() for x in own))
                elif any(similarity(*own, *other) >= threshold for other in hubs):
                    links.append(i)
            yield pa.record_batch([batch["id"].take(pa.array(links, pa.int64())), batch["hub"].take(pa.array(links, pa.int64()))], ["a", "b"])
    return verify


def _joining(threshold: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links that join classes: rows that ask are compared with all rows of other classes.

        With ``p`` and ``q`` the weights as shares, a similarity is at most the
        shared elements' sum of ``max(p, q)`` over the sum of ``max(p, q)`` of all,
        which is found for all rows at once; only rows that reach the threshold
        by it are compared exactly.
        """
        elements, owner, weights, _ = _shingles(pa.concat_arrays(group["text"].chunks))
        begins = np.searchsorted(owner, np.arange(group.num_rows + 1))
        share = weights / np.bincount(owner, weights)[owner]
        place = np.unique(elements, return_inverse=True)[1]
        own = np.zeros(len(elements))
        label = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
        links = []
        for i in np.flatnonzero(group["asks"].to_numpy()):
            if (label == label[i]).all():
                break
            a = slice(begins[i], begins[i + 1])
            own[place[a]] = share[a]
            mine = own[place]
            own[place[a]] = 0
            larger = np.maximum(mine, share)
            less = np.bincount(owner, np.minimum(mine, share), group.num_rows)
            bound = np.bincount(owner, np.where(mine > 0, larger, 0), group.num_rows) / (2 - less) + 1e-9
            while len(left := np.flatnonzero((bound >= threshold) & (label != label[i]))):
                j = left[bound[left].argmax()]
                b = slice(begins[j], begins[j + 1])
                if similarity(elements[a], weights[a], elements[b], weights[b]) >= threshold:
                    links.append((i, j))
                    label[label == label[j]] = label[i]
                bound[j] = 0
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({x: pc.take(group["id"], pa.array(ends[:, k])) for k, x in enumerate("ab")})
    return compare


def shared_buckets(texts: DataFrame) -> DataFrame:
    """The buckets of more than one text, from rows ``(id, bands, size)``: a row per text, with the bucket's count ``n``."""
    placed = saved(texts.select("id", "size", F.explode("bands").alias("bucket")), "buckets")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return saved(placed.join(shared, "bucket"), "members")


def candidates(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of texts to compare first: all of small buckets, and every text with its bucket's most central one.

    The text with more company comes second, so a pair has one form.
    """
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    ranked = members.join(company, "id").select("bucket", "id", "n", F.struct("company", -F.col("id")).alias("rank"))
    hubs = ranked.where((F.col("n") == 2) | (F.col("n") > SMALL)).groupBy("bucket").agg(F.max_by("id", "rank").alias("b"))
    around = members.join(hubs, "bucket").select(F.col("id").alias("a"), "b").where("a <> b")
    few = ranked.where(F.col("n").between(3, SMALL))
    inside = few.select("bucket", F.col("id").alias("a"), F.col("rank").alias("less")).join(
        few.select("bucket", F.col("id").alias("b"), F.col("rank").alias("more")), "bucket").where("less < more")
    return around.union(inside.select("a", "b")).distinct()


def linked_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` whose texts are near-duplicates.

    Texts are sent to the text ``b`` that they are compared with, in parts of
    about ``PART_TEXTS``, so each part holds that text once and none grows with
    the number of its near copies.
    """
    kind = pairs.schema["a"].dataType.simpleString()
    asked = pairs.groupBy("b").agg(F.ceil(F.count("*") / PART_TEXTS).alias("parts"))
    dealt = pairs.join(asked, "b").select("a", F.col("b").alias("hub"), F.pmod(F.xxhash64("a"), "parts").alias("part"))
    asks = dealt.join(texts, dealt["a"] == texts["id"]).select("hub", "part", F.lit(False).alias("is_hub"), "id", "text")
    heads = dealt.select("hub", "part").distinct()
    heads = heads.join(texts, heads["hub"] == texts["id"]).select("hub", "part", F.lit(True).alias("is_hub"), "id", "text")
    rows = heads.union(asks).repartition("hub", "part").sortWithinPartitions("hub", "part", F.desc("is_hub"))
    return rows.mapInArrow(_verify(threshold), f"a {kind}, b {kind}")


def joining_links(members: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float, part_bytes: int = PART_BYTES) -> DataFrame:
    """Links ``(a, b)`` between texts of one large bucket that ``classes`` has in different classes.

    They suffice to join all classes that any link within a bucket joins.
    """
    labelled = members.where(F.col("n") > SMALL).join(classes, "id", "left")
    labelled = saved(labelled.select("bucket", "id", "size", F.coalesce("component_id", "id").alias("component")), "labelled")
    held = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    main = held.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("size").alias("size"),
        (F.sum("size") - F.max_by("size", F.struct("n", "component"))).alias("rest"), F.count("*").alias("classes")).where("classes > 1")
    parts = main.select("bucket", "main", *(F.ceil((F.col(x) + 1) / part_bytes).cast("int").alias(y) for x, y in (("rest", "across"), ("size", "down"))))
    mixed = labelled.join(parts, "bucket")

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, other = ("across", "down") if asks else ("down", "across")
        rows = rows.withColumn(f"{own}_part", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        rows = rows.withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select("bucket", "across_part", "down_part", "id", "component", F.lit(asks).alias("asks"))

    rows = dealt(mixed.where("component <> main"), True).union(dealt(mixed, False)).join(texts, "id")
    kind = members.schema["id"].dataType.simpleString()
    return rows.groupBy("bucket", "across_part", "down_part").applyInArrow(_joining(threshold), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns one row per input row: the id, ``component_id`` (the smallest id in
    its class) and ``kept`` (true for that document).  Other input columns are
    ignored.  Texts without words (null, empty, only punctuation) match
    nothing.  Texts of fewer than five words match only the same words.  Rows
    that repeat an id count as one document; a row without an id takes the
    class of an equal text, else its class is null and it is kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = saved(docs.mapInArrow(_sketch, f"id {kind}, key long, key2 long, bands array<long>, size long"), "sketches")
    worded = sketches.where("key IS NOT NULL")
    texts = saved(worded.groupBy("key", "key2").agg(
        F.min("id").alias("first_id"), F.any_value("bands").alias("bands"), F.any_value("size").alias("size")), "texts")
    members = shared_buckets(texts.where("first_id IS NOT NULL").select(F.col("first_id").alias("id"), "bands", "size"))
    met = saved(docs.join(members.select("id").distinct(), "id", "left_semi"), "met")
    pairs = saved(candidates(members), "pairs")
    links = saved(linked_pairs(pairs, met, threshold), "links")
    more = joining_links(members, components(links), met, threshold)
    classes = components(links.union(more)).withColumnRenamed("id", "first_id")
    of_text = texts.select("key", "key2", "first_id").join(classes, "first_id", "left")
    found = worded.select("id", "key", "key2").join(of_text, ["key", "key2"])
    found = found.select("id", F.coalesce("component_id", "first_id").alias("component_id"))
    found = found.union(sketches.where("key IS NULL").select("id", "id"))
    return found.select(F.col("id").alias(id_col), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
