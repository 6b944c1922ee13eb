"""Remove word passages that an earlier document holds too, by compressed full-text indexes.

Documents are cut into segments such that equal windows of words always come to
one shard: a window goes where the smallest hash among its three-word runs says.
Each shard builds an FM-index over its segments, the Burrows-Wheeler transform
in a wavelet tree with packed bits, and streams the segments through it:
backward search gives the interval of each window, as long as it still matches
more than itself, and windows that match in full report the smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream.llm.words import blocks, hashes, mixed, pack, record_batch, shingles, text_bytes, unpack

SHARD_BYTES = 8 << 20
BLOBS = pa.schema([("shard", pa.int32()), ("text", pa.binary()), ("data", pa.binary())])
PARTS = pa.schema([("part", pa.int32()), ("data", pa.binary())])
SPANS = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.int32()))])


class WaveletTree:
    """Counts of any symbol before any position, in one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._follow(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbol, at) - self.first[symbol]


class FMIndex:
    """Index of a text of numbered words for patterns shorter than ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        n, rank, length = len(text), text, 1
        while length < depth:  # order by the first words, twice as many each time
            after = np.zeros(n, np.int64)
            after[: n - length] = rank[length:] + 1
            rank = np.unique(rank.astype(np.int64) * (int(rank.max()) + n + 2) + after, return_inverse=True)[1]
            length *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        n_symbols = int(text.max()) + 1
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.tree = WaveletTree(text[self.suffixes - 1], n_symbols)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of patterns that get one more word in front."""
        return self.starts[symbol] + self.tree.rank(symbol, low), self.starts[symbol] + self.tree.rank(symbol, high)


def smallest_owner(texts: list[bytes], owners: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each text, the smallest owner of a text that holds it; and where each text's windows begin."""
    numbers: dict[bytes, int] = {}
    words = [t.split(b" ") for t in texts]
    text = np.array([i for w in words for i in (*(numbers.setdefault(x, len(numbers) + 1) for x in w), 0)])
    lengths = np.array([len(w) for w in words])
    begin = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(owners, lengths + 1)
    counts = lengths - window + 1
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) - np.repeat(first - begin, counts)
    found = owner[at]
    index = FMIndex(text, window + 1)
    going, low, high = np.arange(len(at)), np.zeros(len(at), np.int64), np.full(len(at), len(text))
    for step in reversed(range(window)):
        low, high = index.extend(text[at[going] + step], low, high)
        more = high - low > 1  # a pattern that matches once matches only itself
        going, low, high = going[more], low[more], high[more]
    if len(going):
        low, same = np.unique(low, return_inverse=True)
        high = np.unique(high)
        edges = np.column_stack([low, high]).ravel()
        least = np.minimum.reduceat(np.append(owner[index.suffixes], np.iinfo(np.int64).max), edges)[::2]
        found[going] = least[same]
    return found, first


def _by_document(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Table:
    """One row per document with its spans as start, stop, start, stop and so on."""
    order = np.lexsort((start, doc))
    doc, flat = doc[order], np.column_stack([start[order], stop[order]]).astype(np.int32).ravel()
    ids, first = np.unique(doc, return_index=True)
    return pa.table([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)) * 2, pa.int32()), pa.array(flat))], schema=SPANS)


def _by_part(parts: int, doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Table:
    """The spans packed into one row for each part of all documents."""
    part = (mixed(doc) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((start, doc, part))
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts)).tolist()
    rows = [(int(part[order[a]]), pack(*(c[order[a:b]] for c in (doc, start.astype(np.int32), stop.astype(np.int32))))) for a, b in zip(edges, edges[1:], strict=False)]
    return pa.Table.from_batches([record_batch(rows, PARTS)])


def _segments(words: list[bytes], doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and smallest hash of each run of windows that share that hash."""
    runs = shingles(hashes(words), 3)
    span, width = 1, window - 2
    least = runs
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    whole = doc[: len(least)] == doc[window - 1 :]
    edge = np.ones(len(least), bool)
    edge[1:] = (least[1:] != least[:-1]) | (doc[1 : len(least)] != doc[: len(least) - 1])
    at = np.flatnonzero(whole)
    first = np.flatnonzero(edge[at] | np.append(True, np.diff(at) > 1))
    return at[first], np.append(at[first[1:] - 1], at[-1:]) + window, least[at[first]]


def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Word spans that lie in windows also found in a document with a smaller doc_id: doc_id, spans.

    ``spans`` lists start and stop of each span in turn; spans may touch or
    overlap, and documents without any have no row. Windows are compared by
    their words, unchanged. Null, empty and short texts have no windows.
    ``window`` is at least 4 words. Within a block of documents, only the
    smallest document of equal segments goes to a shard, so a passage that very
    many documents share doesn't crowd it. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, size // SHARD_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids = np.array(block["doc_id"].to_pylist(), np.int64)
            split = [t.split() for t in block["text"].to_pylist()]
            words = [w for s in split for w in s]
            if len(words) < window:
                continue
            lengths = np.array([len(s) for s in split])
            doc = np.repeat(np.arange(len(split)), lengths)
            start, stop, key = _segments(words, doc, window)
            if not len(start):
                continue
            text = b" ".join(words)
            places = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
            texts = [text[a:b] for a, b in zip(places[start].tolist(), (places[stop] - 1).tolist(), strict=True)]
            numbers: dict[bytes, int] = {}
            same = np.array([numbers.setdefault(t, len(numbers)) for t in texts])
            owner, begin = ids[doc[start]], (np.cumsum(lengths) - lengths)[doc[start]]
            least = np.full(len(numbers), np.iinfo(np.int64).max)
            np.minimum.at(least, same, owner)
            start, stop, later = start - begin, stop - begin, owner > least[same]
            rows = [(int(ids[0]) % shards, None, pack(owner[later], start[later].astype(np.int32), stop[later].astype(np.int32)))]
            shard = (mixed(key) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            order = order[~later[order]]
            edges = np.searchsorted(shard[order], np.arange(shards + 1)).tolist()
            for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                if b > a:
                    part = order[a:b]
                    joined = np.frombuffer(b"\n".join([texts[i] for i in part.tolist()]), np.uint8)
                    rows.append((s, pack(joined), pack(owner[part], start[part].astype(np.int32), key[part].astype(np.uint32))))
            yield record_batch(rows, BLOBS)

    def search(table: pa.Table) -> pa.Table:
        known = [[np.empty(0, np.int64)] * 3]
        texts, parts = [], []
        for text, data in zip(table["text"].to_pylist(), table["data"].to_pylist(), strict=True):
            if text is None:
                known.append(unpack(data, np.int64, np.int32, np.int32))
            else:
                parts.append(unpack(data, np.int64, np.int32, np.uint32))
                texts.append(text)
        if parts:
            owner, start, key = (np.concatenate([p[i] for p in parts]) for i in range(3))
            kinds = np.unique(key, return_inverse=True)[1]
            low, high = np.full(kinds.max() + 1, np.iinfo(np.int64).max), np.full(kinds.max() + 1, np.iinfo(np.int64).min)
            np.minimum.at(low, kinds, owner)
            np.maximum.at(high, kinds, owner)
            shared = (low != high)[kinds]  # the others lie in one document only
            numbers: dict[bytes, int] = {}
            same, i = [], 0
            for text, part in zip(texts, parts, strict=True):
                lines = unpack(text, np.uint8)[0].tobytes().split(b"\n")
                same.extend(numbers.setdefault(t, len(numbers)) for t, s in zip(lines, shared[i : i + len(part[0])].tolist(), strict=True) if s)
                i += len(part[0])
            if numbers:
                owner, start, same = owner[shared], start[shared], np.array(same)
                least = np.full(len(numbers), np.iinfo(np.int64).max)
                np.minimum.at(least, same, owner)
                found, first = smallest_owner(list(numbers), least, window)
                counts = np.diff(np.append(first, len(found)))[same]
                row = np.repeat(np.arange(len(same)), counts)
                step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                hit = found[first[same[row]] + step] < owner[row]
                row, step = row[hit], step[hit]
                new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1))[: len(row)])
                last = np.append(new[1:], len(row))[: len(new)] - 1
                known.append([owner[row[new]], start[row[new]] + step[new], start[row[new]] + step[last] + window])
        return _by_part(shards, *(np.concatenate([k[i] for k in known]) for i in range(3)))

    def gather(table: pa.Table) -> pa.Table:
        found = [unpack(d, np.int64, np.int32, np.int32) for d in table["data"].to_pylist()]
        return _by_document(*(np.concatenate(c) for c in zip(*found, strict=True)))

    return (
        text_bytes(docs).mapInArrow(read, "shard int, text binary, data binary")
        .groupBy("shard").applyInArrow(search, "part int, data binary")
        .groupBy("part").applyInArrow(gather, "doc_id long, spans array<int>")
    )


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The words outside the spans, joined by single spaces: doc_id, n_words, n_removed, text; every row of ``docs`` stays."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
        for block in blocks(batches):
            rows = []
            for doc_id, text, found in zip(*(block[c].to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                words = text.split()
                kept, end = [], 0
                for a, b in sorted(zip(found[::2], found[1::2], strict=True)) if found else ():
                    kept.extend(words[end:a])
                    end = max(end, b)
                kept.extend(words[end:])
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            yield record_batch(rows, schema)

    joined = text_bytes(docs).join(spans.select("doc_id", "spans"), "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Every document without the passages that an earlier one holds: doc_id, n_words, n_removed, text."""
    return without_spans(docs, repeated_spans(docs, window))
