"""Packing of tokenized documents into training sequences by minimum bin slack.

Documents are cut at multiples of the capacity, which leaves one shorter piece
each. How many pieces of each length there are is a table of at most
``capacity`` rows, so the driver plans whole patterns of lengths from it: a
subset-sum over the lengths left finds the multiset that fills a sequence
closest to capacity, and the pattern is used as often as the counts allow. The
pieces themselves are numbered within their length by Spark and find their
place in the plan by that number.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.sources.snapshots import materialize

#: A tokenizer and its vocabulary as ranks: both give the same ids, the second much faster.
TOKENIZER, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers at once.
REMEMBERED = 500_000
END = b"\0\0\0\0"
_ENCODERS: dict[str, "Encoder"] = {}


class Encoder:
    """Token ids of texts as little-endian 32-bit bytes.

    The tokenizer never joins what stands before a single space with what
    follows, so words are encoded once and remembered. A text with a space next
    to other white space, or at an end, is encoded as a whole.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, RANKS), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.exact = Tokenizer.from_file(os.path.join(folder, TOKENIZER))
        self.fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size[list(ranks.values())] = [len(token) for token in ranks]
        self.following: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> bytes:
        ids = self.exact.encode(text, add_special_tokens=False).ids if SPECIAL in text else self.fast.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words that follow a space, all in one text."""
        new = list(words - self.following.keys())
        self.following.update(dict.fromkeys(new))
        plain = [w for w in new if w and w.strip() == w and SPECIAL not in w]
        if not plain:
            return
        ids = np.array(self.fast.encode_ordinary(" " + " ".join(plain)), "<u4")
        ends = np.cumsum([1 + len(w.encode()) for w in plain])
        cuts = (4 * (1 + np.searchsorted(np.cumsum(self.size[ids]), ends))).tolist()
        codes = ids.tobytes()
        self.following.update(zip(plain, [codes[a:b] for a, b in zip([0, *cuts[:-1]], cuts)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.following) > REMEMBERED:
            self.following = {}
        split = [t.split(" ") for t in texts]
        self._learn({w for p in split for w in p[1:]})
        out = []
        for text, parts in zip(texts, split):
            first, ids = parts[0], list(map(self.following.__getitem__, parts[1:]))
            plain = None not in ids and first.strip() == first != "" and SPECIAL not in first
            out.append(self._whole(first) + b"".join(ids) if plain else self._whole(text))
        return out


def encoder(folder: str | None) -> Encoder:
    """The worker's encoder for a tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    if folder not in _ENCODERS:
        _ENCODERS[folder] = Encoder(folder)
    return _ENCODERS[folder]


def _pieces(capacity: int, folder: str | None):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(folder)
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                rows = []
                for i, ids in zip(batch.column("id").to_pylist(), codes.encode(batch.column("text").to_pylist())):
                    ids += END
                    total = len(ids) // 4
                    rows += [(i, s, min(capacity, total - s), zlib.crc32(ids[4 * s : 4 * (s + capacity)]), total)
                             for s in range(0, total, capacity)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], PIECE)

    return cut


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is the largest within ``room``."""
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left > 0:
            part = min(part, left)
            steps.append((length, part, sums))
            sums |= (sums << (part * length)) & mask
            left, part = left - part, part * 2
        if sums >> room:
            break
    best, used = sums.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> best & 1:
            best -= part * length
            used[length] = used.get(length, 0) + part
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go: ``(length, first, times, each, sequence, offset)``.

    Pieces of ``length`` numbered ``first`` and up fill ``times`` sequences from
    ``sequence`` on with ``each`` pieces at ``offset``. Every pattern takes the
    longest piece left and what fills the rest best; it uses up a length or
    leaves fewer than one pattern needs, so patterns are few.
    """
    left, taken, plan, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        pattern = fullest(rest, capacity - longest)
        pattern[longest] = pattern.get(longest, 0) + 1
        times = min(left[k] // n for k, n in pattern.items())
        offset = 0
        for k, each in sorted(pattern.items(), reverse=True):
            plan.append((k, taken[k], times, each, sequence, offset))
            offset += k * each
            taken[k] += each * times
            left[k] -= each * times
            if not left[k]:
                del left[k]
        sequence += times
    return plan


def pack_sequences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, capacity: int = 1024, tokenizer: str | None = None,
) -> DataFrame:
    """Every document's tokens, cut into pieces and packed into sequences of at most ``capacity``.

    ``tokenizer`` is a folder on every machine with ``byte_bpe_50k.json`` and its
    ranks, by default the one that ``TOKENIZER_DIR`` names. A document
    is its text's ids followed by id 0; null counts as empty text. Returns a row
    for each piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. Rows that repeat an id are
    packed each for itself, and a null id stays null. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    pieces = materialize(texts.mapInArrow(_pieces(capacity, tokenizer), ", ".join(f"{c} long" for c in PIECE)), "pieces")
    spark = docs.sparkSession
    # Pieces of one length may be a third of all, so they are numbered in buckets.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    sizes = materialize(dealt.groupBy("length", "bucket").agg(F.count("*").alias("n")), "piece_counts")
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity), "length long, first long, times long, each long, sequence long, at long")
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32"))
    numbered = dealt.withColumn("place", place - 1).join(before.select("length", "bucket", "before"), ["length", "bucket"])
    numbered = numbered.withColumn("number", F.col("place") + F.col("before")).withColumnRenamed("length", "size")
    here = (F.col("size") == F.col("length")) & (F.col("number") >= F.col("first")) & (
        F.col("number") < F.col("first") + F.col("times") * F.col("each"))
    # The plan's rows are bounded by the number of lengths, so it can be broadcast.
    placed = numbered.join(F.broadcast(plan), here).withColumn("nth", F.col("number") - F.col("first"))
    return placed.select(
        F.col("doc_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(F.col("nth") / F.col("each"))).alias("sequence_id"),
        (F.col("at") + F.col("nth") % F.col("each") * F.col("length")).alias("offset"))
