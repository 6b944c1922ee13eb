"""Score texts with a bigram model by deleted interpolation.

Maximum-likelihood estimates of a word after its context, of the word alone and
of any word at all are mixed. The mixture depends on how frequent the context
is, and expectation-maximisation learns it on held-out counts: every training
token in turn is deleted from the counts that predict it.

Counts meet in shards. Words and word pairs that make up a fixed share of all
tokens are few whatever the size of the corpus; every task knows their counts,
so none of them crowds one shard. All others are counted just as exactly: pairs
meet by their context first, then by their word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentistream.llm.words import blocks, hashes, mixed, pack, record_batch, text_bytes, unpack

#: Bins per factor of ten in which estimates are tallied for the mixture.
BINS = 20
#: More than any bin, to number combinations of bins.
BIN_LIMIT = 1 << 12
#: A context's frequency bucket is the number of binary digits of its count.
BUCKETS = 64
SHARD_BYTES = 24 << 20
BLOBS = pa.schema([("shard", pa.int32()), ("own", pa.bool_()), ("data", pa.binary())])


@dataclass
class Counts:
    """What every task knows of the training tokens: totals, the frequent words and pairs, and the mixture."""

    tokens: int = 0
    distinct: int = 0
    words: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    word_counts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    pair_counts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    mixture: np.ndarray = field(default_factory=lambda: np.full((BUCKETS, 3), 1 / 3))

    def probability(self, pair: np.ndarray, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Mixed estimate from the counts of the pair, the word and the context."""
        mix = self.mixture[buckets(context)]
        return mix[:, 0] * pair / np.maximum(1, context) + mix[:, 1] * word / max(1, self.tokens) + mix[:, 2] / (self.distinct + 1)

    def base(self, word: np.ndarray) -> np.ndarray:
        return np.log10((word + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def buckets(count: np.ndarray) -> np.ndarray:
    """Frequency bucket of contexts by their counts, by factors of two; 0 for contexts never seen."""
    return np.frexp(count)[1]


def places(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """1-based place of each value in a sorted array, 0 where it is missing."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at + 1, 0)


@dataclass
class Tokens:
    """The tokens of a block of documents.

    ``number`` and ``context`` are the places of the word and the one before it
    among the frequent words, 0 for others. ``key`` leads a pair to its shard:
    the hash of a rare context, else that of a rare word, else that of ``other``.
    ``other`` tells the pairs of one key apart: by the word's hash where both
    are rare (``lone``), else by the two places.
    """

    word: np.ndarray
    doc: np.ndarray
    number: np.ndarray
    context: np.ndarray
    key: np.ndarray
    other: np.ndarray
    lone: np.ndarray


def read_tokens(texts: list[bytes], counts: Counts) -> Tokens:
    """Lower-cased words, each text closed by an end token, which is also the context of the next text's first word."""
    split = [t.lower().split() for t in texts]
    word = hashes([w for words in split for w in (*words, b"")])
    before = np.concatenate([hashes([b""]), word[:-1]])
    number = places(counts.words, word)
    context = np.concatenate([places(counts.words, before[:1]), number[:-1]])
    lone = (number == 0) & (context == 0)
    other = np.where(lone, word, (number << 32 | context).astype(np.uint64))
    key = np.where(context == 0, before, np.where(number == 0, word, mixed(other)))
    return Tokens(word, np.repeat(np.arange(len(texts)), [len(w) + 1 for w in split]), number, context, key, other, lone)


def _planes(values: np.ndarray) -> np.ndarray:
    """The first bytes of all values, then the second ones and so on, which compress better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)


def _from_planes(planes: np.ndarray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes.reshape(size, len(planes) // size).T.tobytes(), kind)


def _steps(ascending: np.ndarray) -> np.ndarray:
    return _planes(np.diff(ascending, prepend=np.uint64(0)))


def _from_steps(planes: np.ndarray) -> np.ndarray:
    return np.cumsum(_from_planes(planes, np.uint64), dtype=np.uint64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def pack_pairs(key: np.ndarray, other: np.ndarray, lone: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress rows of word pairs, in any order: each pair once, and no key that follows from ``other``."""
    derived = ~lone & (key == mixed(other))
    order = np.lexsort((other, np.where(derived, np.uint64(0), key), ~derived))
    n = np.count_nonzero(derived)
    key, other, lone = key[order], other[order], lone[order]
    new = _starts(key, other)
    n = np.count_nonzero(new[:n])
    key, other, lone = key[new], other[new], lone[new]
    new_key = _starts(key[n:])
    names, place = np.unique(other[n:], return_inverse=True)
    return pack(np.packbits(new), _steps(other[:n]), np.packbits(new_key), _steps(key[n:][new_key]), _steps(names),
                _planes(place.astype(np.uint32)), lone, *(_planes(c[order]) for c in columns))


def unpack_pairs(value: bytes, *kinds: type) -> list[np.ndarray]:
    """Key, other, lone and the columns of these types that ``pack_pairs`` compressed."""
    new, derived, new_key, keys, names, place, lone, *columns = unpack(value, *[np.uint8] * (7 + len(kinds)))
    columns = [_from_planes(c, kind) for c, kind in zip(columns, kinds, strict=True)]
    derived, place = _from_steps(derived), _from_planes(place, np.uint32)
    other = np.concatenate([derived, _from_steps(names)[place]])
    key = np.concatenate([mixed(derived), _from_steps(keys)[np.cumsum(np.unpackbits(new_key, count=len(place)), dtype=np.int64) - 1]])
    row = np.cumsum(np.unpackbits(new, count=len(columns[0])), dtype=np.int64) - 1
    return [key[row], other[row], lone.astype(bool)[row], *columns]


def pack_keyed(key: np.ndarray, *columns: np.ndarray) -> bytes:
    """Compress rows in which equal keys follow each other."""
    return pack(key, *(_planes(c) for c in columns))


def unpack_keyed(value: bytes, key_kind: type, *kinds: type) -> list[np.ndarray]:
    """The arrays that ``pack_keyed`` compressed, given their types."""
    key, *columns = unpack(value, key_kind, *[np.uint8] * len(kinds))
    return [key, *(_from_planes(c, kind) for c, kind in zip(columns, kinds, strict=True))]


def _by_shard(shards: int, key: np.ndarray, *columns: np.ndarray, pack: Callable[..., bytes] = pack) -> list[tuple]:
    """Rows of (shard, False, packed arrays), dealt by key."""
    order = np.argsort(key, kind="stable")
    key, columns = key[order], [c[order] for c in columns]
    edges = np.searchsorted(key, (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64))
    edges = [0, *edges.tolist(), len(key)]
    return [(s, False, pack(key[a:b], *(c[a:b] for c in columns))) for s, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]


def _sum_by(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row of each distinct key, and each row's number among them."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group


@dataclass
class Pairs:
    """Distinct pairs of a shard: hash of a rare word, place of a frequent one, and the counts of pair and context."""

    key: np.ndarray
    word: np.ndarray
    number: np.ndarray
    pair: np.ndarray
    context: np.ndarray


def _meet(counts: Counts, key: np.ndarray, other: np.ndarray, lone: np.ndarray, n: np.ndarray) -> tuple[Pairs, np.ndarray]:
    """Count pairs and their contexts where all pairs of a rare context are; also each row's number among the pairs."""
    first, group = _sum_by(key, other)
    pair = np.bincount(group, n).astype(np.int64)
    key, other, lone = key[first], other[first], lone[first]
    number, context = (np.where(lone, 0, part).astype(np.int64) for part in (other >> np.uint64(32), other & np.uint64(0xFFFFFFFF)))
    size, rare = counts.word_counts[context], context == 0
    if rare.any():
        same = np.unique(key[rare], return_inverse=True)[1]
        size[rare] = np.bincount(same, pair[rare])[same]
    return Pairs(key, np.where(lone, other, key), number, pair, size), group


def _count_words(docs: DataFrame, shards: int, share: float) -> Counts:
    """Exact totals, and the words that make up ``share`` of the training tokens."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            word, n = np.unique(read_tokens(block["text"].to_pylist(), Counts()).word, return_counts=True)
            yield record_batch(_by_shard(shards, word, n.astype(np.int32), np.full(len(n), n.sum(), np.int32)), BLOBS)

    def merge(table: pa.Table) -> pa.Table:
        parts = [unpack(d, np.uint64, np.int32, np.int32) for d in table["data"].to_pylist()]
        word, group = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        n = np.bincount(group, np.concatenate([p[1] for p in parts])).astype(np.int64)
        often = n >= share * sum(int(p[2][0]) for p in parts)
        return pa.table({"tokens": [int(n.sum())], "distinct": [len(n)], "often": [pack(word[often], n[often])]})

    found = docs.mapInArrow(read, "shard int, own boolean, data binary").groupBy("shard").applyInArrow(
        merge, "tokens long, distinct long, often binary").collect()
    if not found:
        return Counts()
    tokens = sum(r["tokens"] for r in found)
    often = [unpack(r["often"], np.uint64, np.int64) for r in found]
    word, n = (np.concatenate([o[i] for o in often]) for i in (0, 1))
    order = np.argsort(word)
    order = order[n[order] >= share * tokens]
    return Counts(tokens, sum(r["distinct"] for r in found), word[order], np.concatenate([[0], n[order]]))


def _bin(p: np.ndarray) -> np.ndarray:
    """Tally bin of an estimate; -1 for zero."""
    return np.where(p > 0, np.round(-BINS * np.log10(np.maximum(p, 1e-300))), -1).astype(np.int64)


def learn_mixture(tally: np.ndarray, nothing: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation; ``tally`` has bucket, two bins and a count a row."""
    value = lambda b: np.where(b >= 0, 10.0 ** (-b / BINS), 0)
    out = np.full((BUCKETS, 3), 1 / 3)
    for bucket in range(BUCKETS):
        rows = tally[tally[:, 0] == bucket]
        if not len(rows):
            continue
        p = np.column_stack([value(rows[:, 1]), value(rows[:, 2]), np.full(len(rows), nothing)])
        for _ in range(rounds):
            part = p * out[bucket]
            out[bucket] = (part / part.sum(1, keepdims=True) * rows[:, 3:]).sum(0) / rows[:, 3].sum()
        out[bucket] = 0.999 * out[bucket] + 0.001 / 3  # no estimate is ever ruled out
    return out


def _count_pairs(docs: DataFrame, shards: int, share: float, counts: Counts) -> Counts:
    """Add the frequent pairs and the mixture."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            t = read_tokens(block["text"].to_pylist(), counts)
            first, group = _sum_by(t.key, t.other)
            yield record_batch(_by_shard(shards, t.key[first], t.other[first], t.lone[first], np.bincount(group).astype(np.int32), pack=pack_pairs), BLOBS)

    def tallied(code: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, group = np.unique(code * BIN_LIMIT + _bin((word - 1) / max(1, counts.tokens - 1)) + 1, return_inverse=True)
        return code, np.bincount(group, n, len(code)).astype(np.int64)

    def by_context(table: pa.Table) -> pa.Table:
        parts = [unpack_pairs(d, np.int32) for d in table["data"].to_pylist()]
        p, _ = _meet(counts, *(np.concatenate([part[i] for part in parts]) for i in range(4)))
        code = buckets(p.context).astype(np.int64) * BIN_LIMIT + _bin((p.pair - 1) / np.maximum(1, p.context - 1)) + 1
        known = p.number > 0
        often = known & (p.pair >= share * counts.tokens)
        own = pack(*tallied(code[known], counts.word_counts[p.number[known]], p.pair[known]), p.key[often], p.pair[often])
        word, code, n = p.word[~known], code[~known], p.pair[~known]
        first, group = _sum_by(word, code)
        rows = _by_shard(shards, word[first], code[first], np.bincount(group, n, len(first)).astype(np.int64))
        return pa.Table.from_batches([record_batch([*rows, (table["shard"][0].as_py(), True, own)], BLOBS)])

    def by_word(table: pa.Table) -> pa.Table:
        own, data = table["own"].to_pylist(), table["data"].to_pylist()
        out = []
        for d in (d for d, o in zip(data, own, strict=True) if o):
            code, n, key, pair = unpack(d, np.int64, np.int64, np.uint64, np.int64)
            out += [(False, code, n), (True, key.view(np.int64), pair)]
        parts = [unpack(d, np.uint64, np.int64, np.int64) for d, o in zip(data, own, strict=True) if not o]
        if parts:
            word, code, n = (np.concatenate([p[i] for p in parts]) for i in range(3))
            same = np.unique(word, return_inverse=True)[1]
            out.append((False, *tallied(code, np.bincount(same, n)[same], n)))
        return pa.table({
            "often": np.repeat([o for o, *_ in out], [len(c) for _, c, _ in out]),
            "code": np.concatenate([c for _, c, _ in out]), "n": np.concatenate([n for *_, n in out])})

    found = (
        docs.mapInArrow(read, "shard int, own boolean, data binary")
        .groupBy("shard").applyInArrow(by_context, "shard int, own boolean, data binary")
        .groupBy("shard").applyInArrow(by_word, "often boolean, code long, n long")
        .groupBy("often", "code").agg(F.sum("n").alias("n")).toArrow()
    )
    often, code, n = (found[c].to_numpy() for c in ("often", "code", "n"))
    often = often.astype(bool)
    pair = code[often].view(np.uint64)
    order = np.argsort(pair)
    counts.pairs, counts.pair_counts = pair[order], np.concatenate([[0], n[often][order]])
    code, n = code[~often], n[~often]
    tally = np.column_stack([code // BIN_LIMIT**2, code // BIN_LIMIT % BIN_LIMIT - 1, code % BIN_LIMIT - 1, n])
    counts.mixture = learn_mixture(tally, 1 / (counts.distinct + 1))
    return counts


def score_texts(docs: DataFrame, training: Column, share: float = 2e-5) -> DataFrame:
    """Score every whole text with a model of those where ``training`` holds.

    Columns: doc_id, n_tokens, n_known, train_tokens, base_score, score. Tokens
    are the words in lower case (A-Z) and one end token; ``base_score`` is the
    log10 probability by smoothed word counts, ``score`` that of the model. A
    null text counts as empty and has the end token alone. Rows with one doc_id
    are summed up as one document, so it should be unique; without training
    rows every token has the same probability. Other columns are ignored.
    ``share`` only sets which counts every task holds; scores don't depend on it.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(8, size // SHARD_BYTES)
    taught = text_bytes(docs.where(training))
    counts = _count_pairs(taught, shards, share, _count_words(taught, shards, share))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, known = np.array(block["doc_id"].to_pylist(), np.int64), np.array(block["taught"].to_pylist(), bool)
            t = read_tokens(block["text"].to_pylist(), counts)
            place = np.where((t.number > 0) & (t.context > 0), places(counts.pairs, t.key), 0)
            here, size = place > 0, len(ids)
            word = counts.word_counts[t.number[here]]
            score = np.log10(counts.probability(counts.pair_counts[place[here]], word, counts.word_counts[t.context[here]]))
            sums = [np.bincount(t.doc[here], v, size) for v in (counts.base(word), score)]
            own = pack(ids, np.bincount(t.doc, minlength=size), np.bincount(t.doc[here], minlength=size), *sums)
            away = ~here
            rows = _by_shard(shards, t.key[away], t.other[away], t.lone[away], ids[t.doc[away]], known[t.doc[away]], pack=pack_pairs)
            yield record_batch([*rows, (int(ids[0]) % shards, True, own)], BLOBS)

    def summed(doc: np.ndarray, pair: np.ndarray, word: np.ndarray, context: np.ndarray) -> list[np.ndarray]:
        ids, of = np.unique(doc, return_inverse=True)
        scores = [np.bincount(of, v, len(ids)) for v in (counts.base(word), np.log10(counts.probability(pair, word, context)))]
        return [ids, np.zeros(len(ids), np.int64), np.bincount(of, word > 0, len(ids)).astype(np.int64), *scores]

    def split(table: pa.Table, unpack_tokens: Callable[..., list], *kinds: type) -> tuple[list, list]:
        """Sums per document, and the columns of the tokens that still need counts."""
        rows = list(zip(table["own"].to_pylist(), table["data"].to_pylist(), strict=True))
        parts = [unpack_tokens(d, *kinds) for own, d in rows if not own]
        return [unpack(d, np.int64, np.int64, np.int64, float, float) for own, d in rows if own], [np.concatenate(c) for c in zip(*parts, strict=True)]

    def added(sums: list) -> list[np.ndarray]:
        ids, of = np.unique(np.concatenate([s[0] for s in sums]), return_inverse=True)
        total = [np.bincount(of, np.concatenate([s[i] for s in sums]), len(ids)) for i in range(1, 5)]
        return [ids, *(t.astype(np.int64) for t in total[:2]), *total[2:]]

    def by_context(table: pa.Table) -> pa.Table:
        sums, tokens = split(table, unpack_pairs, np.int64, bool)
        rows = []
        if tokens:
            key, other, lone, doc, known = tokens
            p, group = _meet(counts, key, other, lone, known)
            done = p.number[group] > 0
            at = group[done]
            sums.append(summed(doc[done], p.pair[at], counts.word_counts[p.number[at]], p.context[at]))
            at = group[~done]
            rows = _by_shard(shards, p.word[at], p.pair[at].astype(np.int32), p.context[at], doc[~done], known[~done], pack=pack_keyed)
        shard = table["shard"][0].as_py()
        return pa.Table.from_batches([record_batch([*rows, *((shard, True, pack(*s)) for s in sums)], BLOBS)])

    def by_word(table: pa.Table) -> pa.Table:
        sums, tokens = split(table, unpack_keyed, np.uint64, np.int32, np.int64, np.int64, bool)
        if tokens:
            word, pair, context, doc, known = tokens
            same = np.unique(word, return_inverse=True)[1]
            sums.append(summed(doc, pair, np.bincount(same, known)[same], context))
        ids, *total = added(sums)
        rows = _by_shard(shards, mixed(ids), ids, *total, pack=lambda _, *columns: pack_keyed(*columns))
        return pa.Table.from_batches([record_batch(rows, BLOBS)])

    def by_document(table: pa.Table) -> pa.Table:
        sums = [unpack_keyed(d, np.int64, np.int64, np.int64, float, float) for d in table["data"].to_pylist()]
        return pa.table(dict(zip(names, added(sums), strict=True)))

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    parts = text_bytes(docs.withColumn("taught", training), "taught").mapInArrow(read, "shard int, own boolean, data binary")
    return (
        parts.groupBy("shard").applyInArrow(by_context, "shard int, own boolean, data binary")
        .groupBy("shard").applyInArrow(by_word, "shard int, own boolean, data binary")
        .groupBy("shard").applyInArrow(by_document, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        .select("doc_id", "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
