"""Words of many texts at once, as 64-bit hashes.

The functions work on the byte buffer of an Arrow string column, so a task
spends its time in a few numpy passes rather than in a loop over words.  A
word is a run of letters and digits; every non-ASCII character counts as a
letter and ``A-Z`` are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes, which bounds memory: a worker holds some 40 times as much in arrays.
BLOCK_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Which bytes belong to words: ASCII letters, digits and all of non-ASCII text.
WORD_BYTES = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))
#: Which bytes belong to lines.
LINE_BYTES = _BYTES != 10
#: ``A-Z`` to ``a-z``, every other byte to itself.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``max_bytes`` of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_buffer(batch.column(batch.schema.get_field_index(column)))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins (one more entry marks the end); null is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[where[0]:where[-1]], where - where[0]


def hashed_runs(raw: np.ndarray, where: np.ndarray, members: np.ndarray = WORD_BYTES,
                fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``members`` bytes, where each text's runs begin, and the runs' lengths in bytes."""
    inside = members[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = where[:-1][where[:-1] < len(raw)]
    first[begins] = inside[begins]
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(first[at])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(where), np.int64), np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(at)))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE, np.uint64)
    powers[0] = 1
    codes = _BYTE_CODES[fold[raw[at]]] * np.multiply.accumulate(powers)[place]
    hashes = mix(np.add.reduceat(codes, starts) + lengths.astype(np.uint64))
    return hashes, np.searchsorted(at[starts], where), lengths


def owners(firsts: np.ndarray) -> np.ndarray:
    """The number of the text that each run belongs to."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def shingle_counts(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` consecutive words of each text: 44-bit hash, owning text and count.

    They come sorted by text and hash.  A text with fewer words, but not none,
    has one shingle of all its words.
    """
    counts = np.diff(firsts)
    owner = owners(firsts)
    left = np.repeat(firsts[1:], counts) - np.arange(len(hashes))
    short = counts < size
    padded = np.append(hashes, np.zeros(size - 1, np.uint64))
    if short.any():  # the words after a short text's end must not count
        padded = np.append(np.where((left < np.repeat(counts, counts)) & short[owner], np.uint64(0), hashes), np.zeros(size - 1, np.uint64))
        whole = np.zeros(len(counts), np.uint64)
        np.add.at(whole, owner[short[owner]], (hashes * (left.astype(np.uint64) * np.uint64(2) + np.uint64(1)))[short[owner]])
    total = padded[:len(hashes)].copy()
    for i in range(1, size):
        total = total * _BASE + padded[i:i + len(hashes)]
    keep = left >= size
    if short.any():
        heads = short[owner] & (left == np.repeat(counts, counts))
        total[heads] = whole[owner[heads]]
        keep |= heads
    keyed = np.sort((owner[keep].astype(np.uint64) << np.uint64(44)) | (mix(total[keep]) >> np.uint64(20)))
    at = np.flatnonzero(np.append(True, keyed[1:] != keyed[:-1])) if len(keyed) else np.zeros(0, np.int64)
    return keyed[at] & np.uint64((1 << 44) - 1), (keyed[at] >> np.uint64(44)).astype(np.int64), np.diff(np.append(at, len(keyed)))
