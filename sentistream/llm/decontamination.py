"""Find benchmark passages in training documents, by a full-text index per shard of documents.

Windows of the benchmark's words are the phrases. A shard's text is first cut
down to runs of words that the benchmark knows, as nothing else can be part of
an occurrence. An FM-index over these runs then finds each phrase by backward
search through a wavelet tree, and steps from each match to the next sampled
suffix position to locate it. Hit words next to one another form one span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sentistream.llm.substring_dedup import WaveletTree
from sentistream.llm.words import blocks, text_bytes
from sentistream.session import materialize

#: Bytes to lower case for A-Z; all other ASCII characters but digits part words.
LOWERED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SAMPLED_EVERY = 8
FOUND = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
FOUND_DDL = "doc_id long, text_key long, n_words long, spans array<int>, items array<string>"


class Phrases(NamedTuple):
    """Distinct windows of benchmark words: word numbers from 1 on, right-aligned in rows, and the items that hold each."""

    numbers: dict[bytes, int]
    words: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: np.ndarray


def item_phrases(rows: list[Row], window: int) -> Phrases:
    """The windows of each item; an item with fewer words is one window as a whole, one without words has none."""
    numbers: dict[bytes, int] = {}
    names: dict[str, int] = {}
    holders: dict[tuple, set] = {}
    for name, text in rows:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in text.encode().translate(LOWERED).split()]
        if not words:
            continue
        item = names.setdefault(name or "", len(names))
        for i in range(max(1, len(words) - window + 1)):
            holders.setdefault(tuple(words[i : i + window]), set()).add(item)
    aligned = np.zeros((len(holders), window), np.int32)
    for row, phrase in zip(aligned, holders, strict=True):
        row[window - len(phrase) :] = phrase
    counts = np.fromiter(map(len, holders.values()), np.int64, len(holders))
    items = np.array([i for held in holders.values() for i in held], np.int64)
    lengths = np.fromiter(map(len, holders), np.int64, len(holders))
    return Phrases(numbers, aligned, lengths, np.append(0, np.cumsum(counts)), items, np.array(list(names), object))


class LocatingTree(WaveletTree):
    """Wavelet tree that also reads symbols."""

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before."""
        symbol = np.zeros(len(at), np.int64)
        for bit, words, before, zeros in self.levels:
            word, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            one = (words[word] >> rest & np.uint64(1)).astype(bool)
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return symbol, at - self.first[symbol]


class PhraseIndex:
    """FM-index of pieces of text, each ended by a 0; ``offset`` is the place of each word in its piece."""

    def __init__(self, text: np.ndarray, offset: np.ndarray):
        n, ends = len(text), text == 0
        # the ends differ from one another by position, so that no comparison runs past a piece
        rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
        length = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - length] = rank[length:] + 1
            rank = np.unique(rank * (int(rank.max()) + 2) + after, return_inverse=True)[1]
            if int(rank.max()) == n - 1:
                break
            length *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        n_symbols = int(text.max()) + 1
        self.starts = np.append(0, np.cumsum(np.bincount(text, minlength=n_symbols)))
        self.tree = LocatingTree(text[suffixes - 1], n_symbols)
        self.sampled = offset[suffixes] % SAMPLED_EVERY == 0
        self.before = np.cumsum(self.sampled) - self.sampled
        self.positions = suffixes[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which phrases occur, and the interval of suffixes that begin with each. Phrases are right-aligned in their rows."""
        known = len(self.starts) - 1
        going, low, high = np.arange(len(phrases)), np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        found = []
        for step in range(phrases.shape[1]):
            symbol = phrases[going, -1 - step].astype(np.int64)
            fits = symbol < known
            going, low, high, symbol = going[fits], low[fits], high[fits], symbol[fits]
            low, high = (self.starts[symbol] + self.tree.rank(symbol, at) for at in (low, high))
            some = high > low
            done = some & (lengths[going] == step + 1)
            found.append((going[done], low[done], high[done]))
            some &= ~done
            going, low, high = going[some], low[some], high[some]
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows of the index begin."""
        out, going, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(going):
            here = self.sampled[rows]
            out[going[here]] = self.positions[self.before[rows[here]]] + steps
            going, rows, steps = going[~here], rows[~here], steps + 1
            symbol, rank = self.tree.read(rows)
            rows = self.starts[symbol] + rank
        return out


def expand(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ranges that begin at ``first``, and the range that each is from."""
    which = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - first, counts), which


def occurrences(words: np.ndarray, doc: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word of each occurrence in numbered words (0: unknown to the benchmark) of several documents."""
    window, shortest = phrases.words.shape[1], int(phrases.lengths.min())
    edge = np.append(True, (words[1:] == 0) | (words[:-1] == 0) | (doc[1:] != doc[:-1]))
    start = np.flatnonzero(edge)
    length = np.diff(np.append(start, len(words)))
    use = (words[start] > 0) & (length >= shortest)
    start, length = start[use], length[use]
    # long runs become pieces that share all but one word of a window, which bounds the comparisons between suffixes
    stride = 7 * window
    i, run = expand(np.zeros(len(start), np.int64), 1 + np.maximum(0, length - window) // stride)
    start, length = start[run] + i * stride, np.minimum(length[run] - i * stride, stride + window - 1)
    if not len(start):
        return start, start
    place, piece = expand(start, length + 1)
    offset = place - start[piece]
    text = np.where(offset == length[piece], 0, words[np.minimum(place, len(words) - 1)])
    index = PhraseIndex(text, offset)
    which, low, high = index.search(phrases.words, phrases.lengths)
    rows, found = expand(low, high - low)
    return which[found], place[index.locate(rows)]


def _lists(owner: np.ndarray, values: pa.Array, n: int, each: int = 1) -> pa.ListArray:
    """One list per owner from values sorted by owner, ``each`` of them for every entry of ``owner``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)) * each, pa.int32()), values)


def search_block(block: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    """Hit spans and items of each document of one shard."""
    split = [t.translate(LOWERED).split() for t in block["text"].to_pylist()]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    doc, begin = np.repeat(np.arange(len(split)), lengths), np.cumsum(lengths) - lengths
    number = phrases.numbers.get
    words = np.fromiter((number(w, 0) for s in split for w in s), np.int32, len(doc))
    which, at = occurrences(words, doc, phrases) if len(words) and len(phrases.words) else (np.empty(0, np.int64),) * 2
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[which], -1)
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    new = np.append(True, (np.diff(hit) > 1) | (doc[hit[1:]] != doc[hit[:-1]]))[: len(hit)]
    first = hit[new]
    last = hit[np.append(new[1:], True)[: len(hit)]]
    owner = doc[first]
    spans = np.column_stack([first - begin[owner], last + 1 - begin[owner]]).astype(np.int32).ravel()
    pairs = np.unique(doc[at] * len(phrases.words) + which)
    holder, phrase = np.divmod(pairs, max(1, len(phrases.words)))
    item, pair = expand(phrases.first_item[phrase], np.diff(phrases.first_item)[phrase])
    held = np.unique(holder[pair] * len(phrases.names) + phrases.items[item])
    holder, name = np.divmod(held, max(1, len(phrases.names)))
    return pa.RecordBatch.from_arrays([
        block["doc_id"].cast(pa.int64()), block["text_key"], pa.array(lengths),
        _lists(owner, pa.array(spans), len(split), 2), _lists(holder, pa.array(phrases.names[name], pa.string()), len(split)),
    ], schema=FOUND)


def merged(spans: list[int]) -> list[int]:
    """Spans, given as start, stop, start, stop and so on, with those that touch or overlap as one."""
    out: list[int] = []
    for start, stop in sorted(zip(spans[::2], spans[1::2], strict=True)):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], stop)
        else:
            out += [start, stop]
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """Where documents hold benchmark text: doc_id, n_words, spans, items.

    Words are runs of letters and digits, every character outside ASCII counted
    as a letter, and compare without the case of A-Z. ``spans`` lists start and
    stop of each hit passage in words, in turn; ``items`` the ``item_id`` of all
    items with a window in the document, as strings without order. Every row of
    ``docs`` gives one row, repeated ones too; null and empty texts have no
    words. Items without words are never found, items without id are listed as
    an empty string, and repeated ids are one item. An empty benchmark hits
    nothing. Other columns are ignored.

    Tasks get the benchmark in blocks of about ``block_bytes`` of text; documents
    are read once for each block, and their findings are merged.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    n_blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    texts = text_bytes(docs, F.xxhash64("text").alias("text_key"))

    def found_in(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(item_phrases(rows, window))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in blocks(batches):
                yield search_block(part, phrases.value)

        return texts.mapInArrow(search, FOUND_DDL)

    if n_blocks == 1:
        return found_in(0).drop("text_key")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([merged(s) for s in batch["spans"].to_pylist()], pa.list_(pa.int32()))
            yield batch.set_column(batch.schema.get_field_index("spans"), "spans", spans)

    parts = materialize(found_in(0), "benchmark-hits")
    for block in range(1, n_blocks):
        parts = parts.unionByName(materialize(found_in(block), "benchmark-hits"))
    # equal rows have equal findings, so their number is all that has to be kept
    rows = parts.groupBy("doc_id", "text_key", "n_words", "spans", "items").agg(F.count("*").alias("n"))
    whole = rows.groupBy("doc_id", "text_key", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), (F.sum("n") / n_blocks).cast("int").alias("copies"))
    each = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select("doc_id", "text_key", "n_words", "spans", "items").mapInArrow(merge, FOUND_DDL).drop("text_key")
