"""Token counts of texts under a word-piece vocabulary, without building pieces.

Word-piece tokenisation takes the longest piece that begins a word, then the
longest piece that continues it, and so on.  The automaton here finds the
number of pieces in one pass over a word.  It is a trie of the vocabulary in
which every node knows where to go on when no longer piece fits (its failure
link) and how many finished pieces that step leaves behind.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text_blocks import blocks, text_buffer

#: A token never crosses these bounds: runs of letters and digits, and single other characters.
WORDS = re.compile(rb"[a-z0-9\x80-\xff]+|[^\x00-\x20a-z0-9\x7f-\xff]")

#: A worker keeps the counts of at most this many words, then starts afresh.
KEPT_WORDS = 1_000_000

Automaton = tuple[dict[int, int], list[int], list[int]]
_START, _INSIDE, _NONE = 0, 1, -1


def from_byte_pieces(pieces: Iterable[bytes]) -> tuple[set[bytes], set[bytes]]:
    """Split a byte-level vocabulary into pieces that begin a word (written with a space) and pieces that continue one.

    Every single byte may stand in both places, so each word can be tokenised.
    """
    single = {bytes([i]) for i in range(256)}
    pieces = set(pieces)
    return {p[1:] for p in pieces if p[:1] == b" " and len(p) > 1} | single, {p for p in pieces if p[:1] != b" "} | single


def automaton(first: set[bytes], later: set[bytes]) -> Automaton:
    """Edges (``node * 256 + byte`` to node), failure links and popped counts.

    Node 0 is the start of a word, node 1 the place after a finished piece.
    """
    edges: dict[int, int] = {}
    final, fail, popped = [False, False], [_NONE, _NONE], [0, 0]
    for root, pieces in ((_START, first), (_INSIDE, later)):
        for piece in pieces:
            node = root
            for byte in piece:
                key = node << 8 | byte
                if key not in edges:
                    edges[key] = len(final)
                    final.append(False)
                node = edges[key]
            final[node] = True
    fail += [_NONE] * (len(final) - 2)
    popped += [0] * (len(final) - 2)
    children: dict[int, list[tuple[int, int]]] = {}
    for key, child in edges.items():
        children.setdefault(key >> 8, []).append((key & 255, child))
    waiting = deque([_START, _INSIDE])
    while waiting:
        node = waiting.popleft()
        for byte, child in children.get(node, ()):
            waiting.append(child)
            if final[child]:
                fail[child], popped[child] = _INSIDE, 1
                continue
            at, count = fail[node], popped[node]
            while at != _NONE and at << 8 | byte not in edges:
                at, count = fail[at], count + popped[at]
            if at != _NONE:
                fail[child], popped[child] = edges[at << 8 | byte], count
    return edges, fail, popped


def count_pieces(word: bytes, machine: Automaton) -> int:
    """The number of pieces of a word; one that the vocabulary can't spell is one unknown piece."""
    edges, fail, popped = machine
    node = count = 0
    for byte in word:
        while (after := edges.get(node << 8 | byte)) is None:
            count += popped[node]
            node = fail[node]
            if node == _NONE:
                return 1
        node = after
    while node != _INSIDE:
        count += popped[node]
        node = fail[node]
        if node == _NONE:
            return 1
    return count


def token_counts(docs: DataFrame, first: set[bytes], later: set[bytes], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The number of words and of word pieces of every text.

    Returns one row per input row: the id, ``n_words`` and ``n_tokens``.
    ``A-Z`` are lower-cased first.  Null and empty texts have no tokens.  Other
    input columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton(first, later))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, known = shared.value, {}

        def pieces(word: bytes) -> int:
            count = known.get(word)
            if count is None:
                if len(known) >= KEPT_WORDS:
                    known.clear()
                count = known[word] = count_pieces(word, machine)
            return count

        for batch in blocks(batches):
            raw, where = text_buffer(batch.column(1))
            text, n_words, n_tokens = raw.tobytes().lower(), [], []
            for start, stop in zip(where[:-1], where[1:]):
                words = WORDS.findall(text, start, stop)
                n_words.append(len(words))
                n_tokens.append(sum(map(pieces, words)))
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                                  ["id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
