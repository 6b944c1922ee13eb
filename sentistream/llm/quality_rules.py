"""Judge documents by how far their make-up diverges from that of their language.

Two histograms describe a text: its character classes, and its use of the
language's commonest words. Both are compared with those of the whole corpus in
that language by Jensen-Shannon distance. Plain counts guard the judgement:
very short or very repetitive texts fail at once, and a short text's distance
is allowed for the noise that a small count brings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentistream.llm.words import blocks, record_batch, text_bytes

SYMBOLS = b"#*$%&|<>"
STOPS = b".,;:"
#: Class of each byte: 0 lower case, 1 capital, 2 digit, 3 white space, 4 sentence mark, 5 symbol, 6 other mark, 7 beyond ASCII.
CLASSES = np.array([
    7 if c > 127 else 0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit() else 3 if chr(c).isspace()
    else 4 if c in b".,;:'-" else 5 if c in SYMBOLS else 6 for c in range(256)])
N_CLASSES = 8


def repeated_words(words: list[bytes], n: int = 3) -> int:
    """Words that lie in an n-word window found more than once."""
    if len(words) <= n:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    window = ids[: len(ids) - n + 1]
    for i in range(1, n):  # number the windows anew at each step, so that the keys stay small
        window = np.unique(window * len(numbers) + ids[i : len(ids) - n + 1 + i], return_inverse=True)[1]
    twice = np.bincount(window)[window] > 1
    inside = np.zeros(len(words), bool)
    for i in range(n):
        inside[i : i + len(twice)] |= twice
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def word_histogram(words: list[bytes], common: dict[bytes, int]) -> np.ndarray:
    """Count of each common word, sentence marks around it left out, and of all others."""
    get, other = common.get, len(common)
    return np.bincount([get(w.strip(STOPS), other) for w in words], minlength=other + 1)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms: 0 for equal shares, 1 for nothing in common."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    part = lambda a: float(np.sum(a[a > 0] * np.log2(a[a > 0] / m[a > 0])))
    return max(0.0, (part(p) + part(q)) / 2) ** 0.5


def common_words(docs: DataFrame, size: int) -> DataFrame:
    """The ``size`` commonest words of each language, by their counts over all its documents: lang, word, place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found: dict[str, Counter] = {}
            for text, lang in zip(block["text"].to_pylist(), block["lang"].to_pylist(), strict=True):
                found.setdefault(lang, Counter()).update(w.strip(STOPS) for w in text.split())
            yield record_batch([(lang, w, n) for lang, c in found.items() for w, n in c.items()], schema)

    schema = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    counts = text_bytes(docs, "lang").mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size).select("lang", "word", "place")


def language_references(docs: DataFrame, size: int = 64) -> dict:
    """For each language its common words, and both histograms summed over all its documents."""
    common: dict = {}
    for lang, word, _ in sorted(common_words(docs, size).collect(), key=lambda r: r[2]):
        words = common.setdefault(lang, {})
        words[bytes(word)] = len(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sums: dict = {}
            for text, lang in zip(block["text"].to_pylist(), block["lang"].to_pylist(), strict=True):
                words = common.get(lang, {})
                total = sums.setdefault(lang, np.zeros(N_CLASSES + len(words) + 1, np.int64))
                total[:N_CLASSES] += np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=N_CLASSES)
                total[N_CLASSES:] += word_histogram(text.split(), words)
            yield record_batch([(lang, i, int(n)) for lang, total in sums.items() for i, n in enumerate(total)], schema)

    schema = pa.schema([("lang", pa.string()), ("bin", pa.int32()), ("n", pa.int64())])
    bins = text_bytes(docs, "lang").mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    out: dict = {}
    for lang, i, n in bins.collect():
        words = common.get(lang, {})
        out.setdefault(lang, (words, np.zeros(N_CLASSES), np.zeros(len(words) + 1)))[1 + (i >= N_CLASSES)][i - N_CLASSES * (i >= N_CLASSES)] = n
    return out


def apply_quality_rules(docs: DataFrame, most_char_distance: float = 0.2, most_word_distance: float = 0.38,
                        noise: float = 1.0, least_words: int = 50) -> DataFrame:
    """Counts and verdict per document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, char_distance, word_distance, kept. A document
    is kept when it has ``least_words``, at most half of its words lie in
    repeated three-word windows, and neither distance from its language is
    above its limit plus ``noise`` / sqrt(words). A null text counts as empty
    and fails; a null language is a language of its own; repeated rows are
    judged one by one; other columns are ignored.
    """
    references = language_references(docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            for doc_id, text, lang in zip(*(block[c].to_pylist() for c in ("doc_id", "text", "lang")), strict=True):
                words = text.split()
                common, chars, use = references[lang]
                classes = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=N_CLASSES)
                n, repeats = len(words), repeated_words(words)
                failed = n < least_words or 100 * repeats > 50 * n
                a, b = distance(classes, chars), distance(word_histogram(words, common), use)
                allowed = noise / max(n, 1) ** 0.5
                rows.append((doc_id, n, sum(len(w.decode("utf-8", "replace")) for w in words) if not text.isascii() else len(b"".join(words)),
                             sum(map(text.count, (bytes([c]) for c in SYMBOLS))), repeated_lines(text), repeats, failed, a, b,
                             not failed and a <= most_char_distance + allowed and b <= most_word_distance + allowed))
            yield record_batch(rows, schema)

    schema = pa.schema([
        *((c, pa.int64()) for c in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        ("base_failed", pa.bool_()), ("char_distance", pa.float64()), ("word_distance", pa.float64()), ("kept", pa.bool_())])
    return text_bytes(docs, "lang").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
               " char_distance double, word_distance double, kept boolean")
