"""Group rare spellings with the frequent word they differ from by one letter.

Words are arranged in a trie by how often they hold each group of letters, one
group per level. One inserted, deleted or replaced letter makes at most one
group's count larger and one smaller, so a search through the trie may spend one
surplus and one deficit; only the words at the leaves it reaches are compared.

The top of the trie is dealt out over the cluster: its levels count five coarse
groups of letters, and a word also goes to the places where one of these counts
is smaller by one. Two words within the budget meet at exactly one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream.llm.decontamination import expand
from sentistream.llm.words import mixed
from sentistream.session import materialize

#: Letters that the search knows; each is one byte in Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
GROUPS = 32
COARSE = 5
MULTIPLIERS = mixed(np.arange(1, COARSE + 1)) | np.uint64(1)
WORDS_PER_SHARD = 50_000
#: Pairs of trie nodes, and bytes of words, that are looked at together.
MOST_PAIRS = 1 << 19
MOST_BYTES = 1 << 21
PLACED = pa.schema([("shard", pa.int32()), ("place", pa.int64()), ("smaller", pa.int32()), ("word", pa.string()), ("n", pa.int64())])


def text_words(docs: DataFrame) -> DataFrame:
    """Each run of letters in the documents, with A-Z in lower case: doc_id, word. A null text has none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"({LETTERS}+)"))).alias("word"))


def count_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Distinct words of at least ``shortest`` letters that occur ``least`` times or more: word, n."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word holds letters of each group, 255 at most."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64) % GROUPS
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * GROUPS + letters, minlength=len(words) * GROUPS)
    return np.minimum(counts, 255).reshape(len(words), GROUPS)


def places(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words go in the top of the trie: word, place, and the coarse group whose count is one smaller there, or -1."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64) % GROUPS % COARSE
    counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * COARSE + letters, minlength=len(words) * COARSE).reshape(len(words), COARSE)
    own = (counts.astype(np.uint64) * MULTIPLIERS).sum(axis=1, dtype=np.uint64)
    word, group = np.nonzero(counts)
    return np.append(np.arange(len(words)), word), np.append(own, own[word] - MULTIPLIERS[group]), np.append(np.full(len(words), -1), group)


def one_letter_apart(words: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one inserted, deleted or replaced letter."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    begin, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(words) + b"\0\0", np.uint8)
    swap = lengths[a] > lengths[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    out, order = np.zeros(len(a), bool), np.argsort(lengths[a], kind="stable")
    i = 0
    while i < len(order):
        # pairs of like length side by side, as many as the bytes allow
        step = max(1, MOST_BYTES // max(1, int(lengths[a[order[min(len(order) - 1, i + MOST_PAIRS)]]])))
        part = order[i : i + min(step, MOST_PAIRS)]
        short, long = a[part], b[part]
        at = np.arange(int(lengths[short].max()))
        inside = at < lengths[short][:, None]
        x = letters[np.minimum(begin[short][:, None] + at, len(letters) - 1)]
        y = np.minimum(begin[long][:, None] + at, len(letters) - 2)
        differ, shifted = (x != letters[y]) & inside, (x != letters[y + 1]) & inside
        # one more letter: all is equal before some place, and all after it once moved by one
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), lengths[short])
        last = np.where(shifted.any(axis=1), len(at) - shifted[:, ::-1].argmax(axis=1), 0)
        more = lengths[long] - lengths[short]
        out[part] = np.where(more == 0, differ.sum(axis=1) == 1, (more == 1) & (last <= first))
        i += len(part)
    return out


def near_pairs(place: np.ndarray, smaller: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are one letter apart and meet here, each once, by a depth-first search of the trie with itself."""
    counts = letter_counts(words)
    levels = np.column_stack([np.unique(place, return_inverse=True)[1], smaller + 1, counts])
    order = np.lexsort(levels.T[::-1])
    levels = levels[order]
    # a node is the first row of those that agree up to its level; its children are the nodes of the next level inside it
    new = np.logical_or.accumulate(np.vstack([np.ones(levels.shape[1], bool), levels[1:] != levels[:-1]]), axis=1)
    starts = [np.flatnonzero(column) for column in new.T] + [np.arange(len(levels))]
    children = [np.append(np.searchsorted(low, high), len(low)) for high, low in zip(starts, starts[1:], strict=False)]
    roots = np.arange(len(starts[0]))
    nothing = np.zeros(len(roots), np.int8)
    stack, found = [(0, roots, roots, nothing, nothing)], []
    while stack:
        depth, x, y, surplus, deficit = stack.pop()
        if len(x) > MOST_PAIRS:
            half = len(x) // 2
            stack += [(depth, *(v[s] for v in (x, y, surplus, deficit))) for s in (slice(half), slice(half, None))]
            continue
        first, size = children[depth], np.diff(children[depth])
        left, pair = expand(first[x], size[x])
        right, row = expand(first[y[pair]], size[y[pair]])
        left, pair = left[row], pair[row]
        keep = left <= right  # the other half mirrors this one
        left, right, pair = left[keep], right[keep], pair[keep]
        depth += 1
        if depth == len(children):
            different = left < right
            found.append((left[different], right[different]))
            continue
        a, b = (levels[starts[depth][node], depth] for node in (left, right))
        if depth == 1:  # words that lack a letter of the same coarse group here meet elsewhere
            keep, more, less = (a != b) | (a == 0), surplus[pair], deficit[pair]
        else:
            more, less = surplus[pair] + np.maximum(b - a, 0), deficit[pair] + np.maximum(a - b, 0)
            keep = (more <= 1) & (less <= 1)
        stack.append((depth, left[keep], right[keep], more[keep].astype(np.int8), less[keep].astype(np.int8)))
    a, b = (order[np.concatenate([f[i] for f in found])] if found else np.empty(0, np.int64) for i in (0, 1))
    near = one_letter_apart(words, a, b)
    return a[near], b[near]


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of distinct words that are one letter apart, each in both orders: word, near, near_n."""
    shards = 8 + counts.count() * (COARSE + 1) // WORDS_PER_SHARD

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.encode("latin-1") for w in batch["word"].to_pylist()]
            if words:
                word, place, smaller = places(words)
                shard = (mixed(place) % np.uint64(shards)).astype(np.int32)
                rows = batch.take(pa.array(word))
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(place.view(np.int64)), pa.array(smaller, pa.int32()), rows["word"], rows["n"]], schema=PLACED)

    def search(table: pa.Table) -> pa.Table:
        words = [w.encode("latin-1") for w in table["word"].to_pylist()]
        a, b = near_pairs(table["place"].to_numpy(), table["smaller"].to_numpy(), words)
        one, other = table.take(pa.array(np.append(a, b))), table.take(pa.array(np.append(b, a)))
        return pa.table({"word": one["word"], "near": other["word"], "near_n": other["n"]})

    dealt = counts.select("word", F.col("n").cast("long")).mapInArrow(deal, "shard int, place long, smaller int, word string, n long")
    return dealt.groupBy("shard").applyInArrow(search, "word string, near string, near_n long")


def group_spellings(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead each word to the form it is probably a misspelling of: word, n, n_near, form, form_n, root.

    ``counts`` holds distinct words of ``LETTERS`` and how often each occurs. A
    word's form is the most frequent word one letter apart (ties: the first in
    code point order), if it is at least ``ratio`` times as frequent, else null.
    ``root`` is where forms lead in the end, the word itself if it has none.
    Every word gives one row; an empty table gives none. Null words are left out.
    """
    counts = materialize(counts.select("word", "n").where("word is not null"), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.less") >= F.col("n") * ratio
    forms = materialize(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n")), "word-forms")
    # every round doubles how far a word has been followed; frequencies grow by the ratio on the way, which bounds it
    ends = forms.where("form is not null").select("word", F.col("form").alias("end"))
    while True:
        further = ends.select(F.col("word").alias("end"), F.col("end").alias("next"))
        joined = materialize(ends.join(further, "end", "left"), "word-roots")
        ends = joined.select("word", F.coalesce("next", "end").alias("end"))
        if joined.where("next is not null").isEmpty():
            break
    return forms.join(ends, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("end", "word").alias("root"))
