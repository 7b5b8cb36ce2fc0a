"""Byte-level BPE encoding and decoding with a given rank file.

A text is cut by the split pattern of the vocabulary.  The bytes of each word
are folded, merge by merge, always joining the leftmost neighbours whose union
ranks lowest.  Words recur, so a worker folds a word once and keeps its ids.
Decoding joins the bytes of the pieces.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_blocks import blocks

#: How texts are split before merging, for the rank files in the tiktoken format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A worker keeps the ids of at most this many words, then starts afresh.
KEPT_WORDS = 500_000
#: Words of up to this many bytes are merged by plain search.
SHORT = 40
_NO_RANK = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces and ranks of a file in the tiktoken format."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word.

    In a long word, the possible merges wait in a heap, so that its time grows
    with its length and the logarithm of it.
    """
    if word in ranks:
        return [ranks[word]]
    if len(word) <= SHORT:
        parts = [word[i:i + 1] for i in range(len(word))]
        scores = [ranks.get(word[i:i + 2], _NO_RANK) for i in range(len(word) - 1)]
        while scores and (best := min(scores)) < _NO_RANK:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at < len(scores):
                scores[at] = ranks.get(parts[at] + parts[at + 1], _NO_RANK)
            if at:
                scores[at - 1] = ranks.get(parts[at - 1] + parts[at], _NO_RANK)
        return [ranks[part] for part in parts]
    ends = list(range(1, len(word) + 1)) + [len(word)]
    before = list(range(-1, len(word)))
    merges = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(merges)
    while merges:
        _, start, end = heappop(merges)
        middle = ends[start]
        if middle >= len(word) or middle <= start or ends[middle] != end:
            continue  # one of the two parts has been merged since
        ends[start], ends[middle] = end, -1
        before[end] = start
        if end < len(word) and (rank := ranks.get(word[start:ends[end]])) is not None:
            heappush(merges, (rank, start, ends[end]))
        if (left := before[start]) >= 0 and (rank := ranks.get(word[left:end])) is not None:
            heappush(merges, (rank, left, end))
    ids, start = [], 0
    while start < len(word):
        ids.append(ranks[word[start:ends[start]]])
        start = ends[start]
    return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text.

    Returns one row per input row: the id, ``tokens`` (array of int) and
    ``tokens_sha256``, the digest of the ids as little-endian 32-bit integers.
    A null text is empty and has no tokens.  Other input columns are ignored.
    """
    # The second map is filled by each worker, which keeps it from task to task.
    shared = docs.sparkSession.sparkContext.broadcast((ranks, {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, (ranks, known) = regex.compile(SPLIT_PATTERN).findall, shared.value

        def coded(words: list[str]) -> bytes:
            try:
                return b"".join(map(known.__getitem__, words))
            except KeyError:
                if len(known) > KEPT_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = array("I", encode_word(word.encode(), ranks)).tobytes()
                return b"".join(map(known.__getitem__, words))

        for batch in blocks(batches):
            texts = [coded(split(text or "")) for text in batch.column(1).to_pylist()]
            offsets = np.append(0, np.cumsum([len(x) // 4 for x in texts])).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(texts), "<i4")))
            digests = pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())
            yield pa.record_batch([batch.column(0), tokens, digests], ["id", "tokens", "tokens_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, tokens array<int>, tokens_sha256 string").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``tokens`` stand for; null tokens stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.full(max(shared.value.values(), default=0) + 1, None, object)
        for piece, rank in shared.value.items():
            pieces[rank] = piece
        for batch in batches:
            tokens = batch.column(batch.schema.get_field_index("tokens"))
            ids, ends = tokens.values.to_numpy(), tokens.offsets.to_numpy()
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [b"".join(pieces[ids[ends[i]:ends[i + 1]]].tolist()) for i in range(start, start + part.num_rows)]
                absent = tokens.slice(start, 500).is_null().to_numpy(zero_copy_only=False)
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary(), mask=absent)], [*part.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit(None).cast("binary")).schema)
