"""Pack documents into as few fixed-length token sequences as possible.

Partitions pack their pieces by best-fit decreasing. Dual feasible functions
give a lower bound on the sequences that a partition's pieces need; a partition
that meets it is done but for its emptiest sequence. The others release their
emptiest sequences too, and all released pieces are dealt to fewer partitions
and packed again, until one partition is left.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentistream.llm.words import blocks, record_batch, text_bytes
from sentistream.session import materialize

END = 0
ASCII = bytes(range(128))
#: In lower case, this letter leaves a loose dot that joins the mark after it.
DOTTED = "İ".encode()


class TokenMemory:
    """Token ids of texts, put together from those of their parts.

    No token of this vocabulary holds white space, or letters and marks at once.
    Where a text has only letters beyond ASCII and no quote or special token,
    its parts are its runs of letters and of marks; otherwise its words. A part
    met before costs one look-up. What is remembered is bounded; a full memory
    starts anew.
    """

    RUNS = re.compile(rb"[a-z\x80-\xff]+|[^\sa-z\x80-\xff]+")

    def __init__(self, tokenizer: Tokenizer, most_parts: int = 500_000):
        self.tokenizer, self.most_parts = tokenizer, most_parts
        self.known: dict[bytes, bytes] = {}

    def _parts(self, text: bytes) -> list[bytes]:
        beyond = text.translate(None, ASCII)
        if b"'" in text or b"<|" in text or DOTTED in text or beyond and not beyond.decode("utf-8", "replace").isalpha():
            return text.split()
        return self.RUNS.findall(text.lower())

    def _learn(self, parts: list[bytes]) -> None:
        letters = [p for p in parts if p.decode("utf-8", "replace").isalpha()]
        pieces = []
        if letters:
            text = self.tokenizer.normalizer.normalize_str(b" ".join(letters).decode())
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if len(pieces) == len(letters):  # each is one piece for the vocabulary's merges
            split = self.tokenizer.model.tokenize
            self.known.update((p, array("I", [t.id for t in split(piece)]).tobytes()) for p, (piece, _) in zip(letters, pieces, strict=True))
        others = [p for p in parts if p not in self.known]
        codes = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in others], add_special_tokens=False)
        self.known.update((p, array("I", c.ids).tobytes()) for p, c in zip(others, codes, strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """32-bit ids of each text."""
        if len(self.known) > self.most_parts:
            self.known = {}
        parts = [self._parts(t) for t in texts]
        new = list(set().union(*parts).difference(self.known))
        for i in range(0, len(new), 20_000):
            self._learn(new[i : i + 20_000])
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


@lru_cache(maxsize=1)
def token_memory(source: str) -> TokenMemory:
    """The memory of this Python worker, which its later tasks go on using."""
    return TokenMemory(Tokenizer.from_str(source))


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """Cut every document's tokens, with an end mark, into pieces of at most ``length``: doc_id, piece, start, length, ids_crc32.

    A null or empty text is the end mark alone. Lower-casing, which joins no
    words, is the vocabulary's; ``tokenizer_file`` is read where Spark's driver runs.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), *((c, pa.int64()) for c in ("start", "length", "ids_crc32"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memory = token_memory(source.value)
        for block in blocks(batches, 4 << 20):
            rows = []
            for doc_id, ids in zip(block["doc_id"].to_pylist(), memory.encode(block["text"].to_pylist()), strict=True):
                ids += END.to_bytes(4, "little")
                for i in range(0, len(ids), 4 * length):
                    part = ids[i : i + 4 * length]
                    rows.append((doc_id, i // (4 * length), i // 4, len(part) // 4, zlib.crc32(part)))
            yield record_batch(rows, schema)

    return text_bytes(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest_bins(lengths: np.ndarray, size: int) -> int:
    """Lower bound on the bins for these lengths, by dual feasible functions.

    For a threshold t, pieces above size - t count as whole bins, pieces below
    t as nothing, the rest as they are; no packing needs fewer bins than the
    sum. The other family rounds shares down to multiples of 1 / k.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(np.int64)
    x = np.arange(size + 1)
    mass, number = np.cumsum(count * x), np.cumsum(count)
    t = np.arange(size // 2 + 1)
    middle = mass[size - t] - np.where(t > 0, mass[t - 1], 0)
    best = int(np.max(-(-(middle + size * (number[size] - number[size - t])) // size)))
    for k in range(1, 21):
        scaled = (k + 1) * x
        whole = np.where(scaled % size == 0, x * k, scaled // size * size)
        best = max(best, -(-int((count * whole).sum()) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece and the room left in each bin; a piece goes where it leaves least room."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a bin has room r
    left: list[int] = []
    bins = np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            b, room = len(left), size
            left.append(size)
        bins[i], left[b] = b, room - n
        if room > n:
            by_room[room - n].append(b)
            rooms |= 1 << (room - n)
    return bins, np.array(left, np.int64)


def _pack_partition(size: int, round_no: int, last: bool):
    """Packs one partition; unless ``last``, marks the emptiest sequences as released, more of them the wider the gap to the bound."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = group["length"].to_numpy()
        bins, left = best_fit_decreasing(lengths, size)
        released = np.zeros(len(left), bool)
        if not last:
            gap = len(left) - fewest_bins(lengths, size)
            released[np.argsort(-left, kind="stable")[: 1 + 8 * gap]] = True
        order = np.argsort(bins, kind="stable")
        group, bins, lengths = group.iloc[order], bins[order], lengths[order]
        before = np.cumsum(lengths) - lengths
        number = (round_no << 56) + (int(group["_part"].iloc[0]) << 28)
        return group.drop(columns="_part").assign(
            sequence_id=number + bins, offset=before - before[np.searchsorted(bins, bins)], _released=released[bins])

    return pack


def pack_pieces(pieces: DataFrame, size: int = 2048, partition_pieces: int = 50_000, merge: int = 16) -> DataFrame:
    """Place every piece: the columns of ``pieces`` with sequence_id and offset.

    ``pieces`` needs doc_id, piece and length (1 to ``size``). Rounds grow with
    the logarithm of the partitions. An empty table gives an empty result.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    parts = -(-pieces.count() // partition_pieces) or 1
    todo, done = pieces, []
    while True:
        last, round_no = parts == 1, len(done)
        dealt = todo.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_no)), F.lit(parts)))
        packed = materialize(
            dealt.groupBy("_part").applyInPandas(
                _pack_partition(size, round_no, last), f"{schema}, sequence_id long, offset long, _released boolean"),
            "packed")
        done.append(packed.where("not _released").drop("_released"))
        if last:
            return reduce(DataFrame.unionByName, done)
        todo, parts = packed.where("_released").select(*columns), -(-parts // merge)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Tokenize and pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only documents longer than ``size`` are cut. Null texts count as empty,
    repeated rows are packed as often as they occur, other columns are ignored.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer_file, size), "pieces"), size)
