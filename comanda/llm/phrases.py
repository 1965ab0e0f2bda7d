"""Collocations: phrases whose words stand together far more often than apart.

Each task sorts the word sequences of its texts and builds a weighted acyclic
automaton from them: sequences share the states of their common beginning, and
an arc's weight is how often it is passed. Automata are cut at ranges of
sequences, and those of one range are joined into one by adding up weights. A
phrase's parts are looked up by running both sides of a cut through the joint
automaton, which in tables is a join on their labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.words import LOWER, hash_words, mix, runs, slices, word_spans
from comanda.sources.snapshots import materialize

#: A task sorts so many words at a time.
CHUNK_WORDS = 2_000_000
#: Text whose sequences make up about one range.
RANGE_BYTES = 1 << 24
#: Text from which the ranges are chosen; it has no influence on results.
SAMPLE_BYTES = 1 << 24
#: Bits that tell frequent sequences from others, at most.
MAX_BITS = 1 << 27
#: 32-bit words of that table that are filled and sent in one piece.
PIECE = 1 << 14

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SPACED = np.where(_BREAK, 32, np.arange(256)).astype(np.uint8)


class Words:
    """Words of texts, one after another: hash, language, and whether the next one follows in the same piece."""

    def __init__(self, langs: pa.Array, data: np.ndarray, ends: np.ndarray):
        spaced = _SPACED[data]
        found, bounds = hash_words(spaced, ends)
        self.hash = np.maximum(found, np.uint64(1))  # 0 stands for the end of a piece
        self.begins, _ = word_spans(spaced, ends)
        text = np.repeat(np.arange(len(ends) - 1), np.diff(bounds))
        piece = np.cumsum(_BREAK[data])[self.begins] + text
        self.follows = np.append(piece[1:] == piece[:-1], False)[: len(text)]
        names = langs.dictionary_encode()
        self.langs = np.array([zlib.crc32(n.encode()) for n in names.dictionary.to_pylist()], np.uint32)[names.indices.to_numpy()][text]
        self.names = dict(zip((zlib.crc32(n.encode()) for n in names.dictionary.to_pylist()), names.dictionary.to_pylist()))
        self._letters, self._ends = LOWER[spaced], ends

    def spelled(self) -> tuple[np.ndarray, pa.Array]:
        """Each different word's hash and letters."""
        words, at = np.unique(self.hash, return_index=True)
        blank = np.flatnonzero(self._letters == 32)
        blank = np.unique(np.concatenate([blank, np.flatnonzero(self._letters == 9), self._ends]))
        begins = self.begins[at]
        length = blank[np.searchsorted(blank, begins, "right")] - begins
        offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        letters = self._letters[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], length)]
        return words, pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(letters.tobytes()))


def fold_arcs(paths: np.ndarray, weight: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """An automaton from sorted distinct sequences: labels by depth, arcs that leave each state, and last weights."""
    fresh = np.ones(paths.shape, bool)
    fresh[1:] = np.logical_or.accumulate(paths[1:] != paths[:-1], axis=1)
    labels = [paths[fresh[:, d], d] for d in range(paths.shape[1])]
    fans = [np.add.reduceat(fresh[:, d + 1], np.flatnonzero(fresh[:, d]), dtype=np.int64) for d in range(paths.shape[1] - 1)]
    return labels, fans, weight


def unfold_arcs(labels: list[np.ndarray], fans: list[np.ndarray]) -> np.ndarray:
    """All sequences that an automaton accepts, in order."""
    ends = np.ones(len(labels[-1]), np.int64)
    columns = [labels[-1]]
    for label, fan in zip(labels[-2::-1], fans[::-1]):
        ends = np.add.reduceat(ends, np.cumsum(fan) - fan)
        columns.append(np.repeat(label, ends))
    return np.stack(columns[::-1], axis=1)


def _sum_equal(paths: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of sorted ``paths`` and their summed weights."""
    start = np.flatnonzero(np.r_[True, (paths[1:] != paths[:-1]).any(1)])
    return paths[start], np.add.reduceat(weight, start)


def _keys(paths: np.ndarray, depth: int, fill: int = 0) -> np.ndarray:
    """Places of sequences in the order of ranges; of all that begin so, the first or (``fill`` 1) last."""
    bits = 64 // depth
    key = np.zeros(len(paths), np.uint64)
    for d in range(depth):
        part = paths[:, d] >> np.uint64(64 - bits) if d < paths.shape[1] else np.uint64(fill * ((1 << bits) - 1))
        key = (key << np.uint64(bits)) | part
    return key


def _cells(lang: np.ndarray, paths: np.ndarray, bits: int) -> np.ndarray:
    """The bit that stands for each sequence of a language."""
    out = lang.astype(np.uint64)
    for d in range(paths.shape[1]):
        out = mix(out * np.uint64(3) + paths[:, d])
    return (out & np.uint64(bits - 1)).astype(np.int64)


def _ahead(x: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([x[by:], np.zeros(min(by, len(x)), x.dtype)])


def _sequences(words: np.ndarray, follows: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``depth`` words from each word on, zeros after the end of its piece, and whether all are there."""
    going, columns = np.ones(len(words), bool), [words]
    for d in range(1, depth):
        going = going & _ahead(follows, d - 1)
        columns.append(np.where(going, _ahead(words, d), np.uint64(0)))
    return np.stack(columns, axis=1), going


def _build(depth: int, frequent: np.ndarray | None, cuts: np.ndarray):
    """Automata of the texts' word sequences, one for each language and range.

    With ``frequent``, only whole sequences count whose two parts of one word
    less may be frequent.
    """
    def automata(chunk: list[Words]) -> Iterator[pa.RecordBatch]:
        langs = np.concatenate([c.langs for c in chunk])
        paths, whole = _sequences(np.concatenate([c.hash for c in chunk]), np.concatenate([c.follows for c in chunk]), depth)
        if frequent is not None:
            for part in (slice(0, depth - 1), slice(1, depth)):
                at = np.flatnonzero(whole)
                cell = _cells(langs[at], paths[at, part], len(frequent) * 8)
                whole[at] = frequent[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 > 0
            langs, paths = langs[whole], paths[whole]
        if not len(paths):
            return
        names = {k: v for c in chunk for k, v in c.names.items()}
        spelled = [c.spelled() for c in chunk] if frequent is None else []
        known, first = np.unique(np.concatenate([s[0] for s in spelled]), return_index=True) if spelled else (None, None)
        letters = pa.concat_arrays([s[1] for s in spelled]).take(pa.array(first)) if spelled else None
        places = np.searchsorted(cuts, _keys(paths, depth), "right")
        order = np.lexsort((*paths.T[::-1], places, langs))
        langs, places, paths = langs[order], places[order], paths[order]
        starts = np.flatnonzero(np.r_[True, (langs[1:] != langs[:-1]) | (places[1:] != places[:-1])])
        for a, b in zip(starts, np.r_[starts[1:], len(paths)]):
            labels, fans, weight = fold_arcs(*_sum_equal(paths[a:b], np.ones(b - a, np.int64)))
            words = letters.take(pa.array(np.searchsorted(known, labels[0]))).to_pylist() if spelled else []
            yield pa.RecordBatch.from_pydict({
                "place": [int(places[a])], "lang": [names[int(langs[a])]], "labels": [np.concatenate(labels).view(np.int64)],
                "fans": [np.concatenate([[len(x) for x in labels], *fans])], "weight": [weight], "words": [words]}, _AUTOMATON)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n = [], 0
        for batch in batches:
            for rows, data, ends in slices(batch, "text"):
                words = Words(rows.column("lang"), data, ends)
                if len(words.hash):
                    chunk.append(words)
                    n += len(words.hash)
                if n >= CHUNK_WORDS:
                    yield from automata(chunk)
                    chunk, n = [], 0
        if n:
            yield from automata(chunk)

    return build


_AUTOMATON = pa.schema([
    ("place", pa.int64()), ("lang", pa.string()), ("labels", pa.list_(pa.int64())), ("fans", pa.list_(pa.int32())),
    ("weight", pa.list_(pa.int32())), ("words", pa.list_(pa.string()))])
_COUNTED = pa.schema([("lang", pa.string()), ("path", pa.list_(pa.int64())), ("n", pa.int64()), ("word", pa.string())])


def _union(depth: int, least: int, shorter: bool, cuts: np.ndarray):
    """Sequences passed ``least`` times or more in the joint automaton of each language and range.

    With ``shorter``, all states count, not just the last. Weights of states
    that other ranges may share are given whatever they are.
    """
    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["place", "lang"]):
            paths, weights, first, words = [], [], [], []
            for row in range(group.num_rows):
                labels = group.column("labels")[row].values.to_numpy().view(np.uint64)
                fans = group.column("fans")[row].values.to_numpy().astype(np.int64)
                sizes = fans[:depth]
                by_depth = np.split(labels, np.cumsum(sizes)[:-1])
                paths.append(unfold_arcs(by_depth, np.split(fans[depth:], np.cumsum(sizes[:-1])[:-1]) if depth > 1 else []))
                weights.append(group.column("weight")[row].values.to_numpy().astype(np.int64))
                if shorter:
                    first.append(by_depth[0])
                    words.append(group.column("words")[row].values)
            merged, weight = np.concatenate(paths), np.concatenate(weights)
            order = np.lexsort(merged.T[::-1])
            merged, weight = _sum_equal(merged[order], weight[order])
            lang = group.column("lang")[0].as_py()
            if shorter:
                known, at = np.unique(np.concatenate(first), return_index=True)
                letters = pa.concat_arrays(words).take(pa.array(at))
                yield pa.RecordBatch.from_pydict({"lang": [lang], "path": [[]], "n": [int(weight.sum())], "word": [None]}, _COUNTED)
            for d in range(1 if shorter else depth, depth + 1):
                prefix, n = _sum_equal(merged[:, :d], weight)
                ends = [np.searchsorted(cuts, _keys(prefix, depth, fill), "right") for fill in (0, 1)]
                keep = (prefix[:, -1] > 0) & ((n >= least) | (ends[0] != ends[1]))
                prefix, n = prefix[keep], n[keep]
                path = pa.ListArray.from_arrays(np.arange(0, len(prefix) * d + 1, d, dtype=np.int32), prefix.ravel().view(np.int64))
                word = letters.take(pa.array(np.searchsorted(known, prefix[:, 0]))) if shorter and d == 1 else pa.nulls(len(prefix), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(prefix), pa.string()), path, pa.array(n), word], schema=_COUNTED)

    return union


def _frequent_bits(counted: DataFrame, length: int) -> np.ndarray:
    """A bit for each counted sequence of ``length`` words, in a table of bounded size."""
    rows = counted.where(F.size("path") == length)
    bits = 1 << 16
    n = rows.count()
    while bits < min(MAX_BITS, 16 * n):
        bits *= 2

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                langs = np.array([zlib.crc32(x.encode()) for x in b.column("lang").to_pylist()], np.uint32)
                cell = np.unique(_cells(langs, b.column("path").flatten().to_numpy().view(np.uint64).reshape(-1, length), bits))
                at = np.flatnonzero(np.r_[True, cell[1:] >> 5 != cell[:-1] >> 5])
                yield pa.RecordBatch.from_pydict({"at": cell[at] >> 5, "bits": np.bitwise_or.reduceat(np.int64(1) << (cell & 31), at)})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {}
        for b in batches:
            at, marks = b.column("at").to_numpy(), b.column("bits").to_numpy().astype("<u4")
            for piece in np.unique(at // PIECE).tolist():
                here = at // PIECE == piece
                np.bitwise_or.at(pieces.setdefault(piece, np.zeros(PIECE, "<u4")), at[here] % PIECE, marks[here])
        yield pa.RecordBatch.from_pydict({"piece": pa.array(list(pieces), pa.int64()), "bits": pa.array([p.tobytes() for p in pieces.values()], pa.binary())})

    # Only the finished table is collected: it is far smaller than a row for each of its words.
    marked = rows.select("lang", "path").mapInArrow(mark, "at long, bits long")
    out = np.zeros(-(-bits // 32 // PIECE) * PIECE, "<u4")
    for piece, filled in marked.repartition(F.floor(F.col("at") / PIECE)).mapInArrow(fill, "piece long, bits binary").collect():
        out[piece * PIECE : (piece + 1) * PIECE] = np.frombuffer(filled, "<u4")
    return out[: bits // 32].view(np.uint8)


def _range_cuts(rows: DataFrame, size: int, depth: int) -> np.ndarray:
    """Where to cut all sequences into ranges of about equal size, judged by a sample of texts."""
    count = max(4 * rows.sparkSession.sparkContext.defaultParallelism, size // RANGE_BYTES)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in slices(batch, "text"):
                words = Words(part.column("lang"), data, ends)
                keys = np.unique(_keys(_sequences(words.hash, words.follows, depth)[0], depth)) if len(words.hash) else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_pydict({"key": keys[mix(keys) % np.uint64(64) == 0].view(np.int64)})

    some = rows.sample(min(1.0, SAMPLE_BYTES / max(1, size)), 1).mapInArrow(pick, "key long").distinct().toPandas()
    keys = np.sort(some["key"].to_numpy(np.int64).view(np.uint64))
    return np.unique(keys[np.linspace(0, len(keys) - 1, count + 1).astype(int)[1:-1]]) if len(keys) else keys


def count_sequences(docs: DataFrame, text_col: str, lang_col: str, longest: int, least: int) -> DataFrame:
    """``(lang, path, n, word)`` of all sequences of up to ``longest`` words that occur ``least`` times or more.

    ``path`` holds the words' hashes; single words have their letters as
    ``word``, and the empty path has the number of all words.
    """
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = frequent = None
    for depth in range(2, longest + 1):
        cuts = _range_cuts(rows, size, depth)
        built = rows.mapInArrow(_build(depth, frequent, cuts), "place long, lang string, labels array<long>, fans array<int>, weight array<int>, words array<string>")
        found = built.repartition(len(cuts) + 1, "place").sortWithinPartitions("place", "lang").mapInArrow(
            _union(depth, least, frequent is None, cuts), "lang string, path array<long>, n long, word string")
        # A state that several ranges share has its weight in parts.
        found = found.groupBy("lang", "path").agg(F.sum("n").alias("n"), F.min("word").alias("word")).where((F.col("n") >= least) | (F.size("path") == 0))
        found = materialize(found, "phrases", f"length_{depth}")
        counted = found if counted is None else counted.unionByName(found)
        if depth < longest:
            frequent = _frequent_bits(found, depth)
    return counted


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *, longest: int = 3, least: int = 10, top: int = 2000, inside_percent: int = 50,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs; A-Z count as a-z. Candidates are phrases of two to
    ``longest`` words that occur ``least`` times or more within pieces. A cut
    into two parts scores ``1000000 * a * a / (l * r)``, rounded down, from the
    counts of phrase and parts; the lowest cut counts (of equal ones the
    first). A phrase is dropped if a longer candidate around it makes up
    ``inside_percent`` of its uses.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``. A null language is ``und``; null and empty texts
    have no words. Repeated rows all count, texts of any length are read whole,
    and other columns are ignored. Words are told apart by 64-bit hashes, which
    among a billion different words leaves a chance of 3 % that two are taken
    for one.
    """
    counted = count_sequences(docs, text_col, lang_col, longest, least)
    counts = counted.select("lang", "path", "n")
    length = F.size("path")
    phrases = counts.where(length >= 2).withColumnRenamed("n", "a")
    part = lambda name: counts.select("lang", F.col("path").alias(name + "_path"), F.col("n").alias(name))
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1))).select(
        "*", F.slice("path", F.lit(1), F.col("k")).alias("l_path"), F.slice("path", F.col("k") + 1, length - F.col("k")).alias("r_path"))
    cut = cut.join(part("l"), ["lang", "l_path"]).join(part("r"), ["lang", "r_path"])
    # Whole numbers of up to 38 digits: the products pass 64 bits.
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cut = cut.withColumn("over", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", wide("l") * wide("r"))
    scored = cut.withColumn("score", F.expr("over div under")).groupBy("lang", "path", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    shorter = phrases.where(length > 2).withColumn("size", F.explode(F.sequence(F.lit(2), length - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), length - F.col("size") + 1)))
    around = shorter.groupBy("lang", F.slice("path", F.col("start"), F.col("size")).alias("path")).agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "path"], "left").where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
    best = [F.desc("score"), F.desc("a")]
    order = Window.partitionBy("lang").orderBy(*best)
    # Equal scores stay together until the letters decide.
    chosen = kept.select("lang", "path", "a", "cut.*").withColumn("place", F.rank().over(order)).where(F.col("place") <= top)
    words = counted.where(length == 1).select("lang", F.element_at("path", 1).alias("label"), "word")
    spelled = chosen.select("lang", "path", F.posexplode("path").alias("at", "label")).join(words, ["lang", "label"]).groupBy("lang", "path").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    totals = counts.where(length == 0).select("lang", "n")
    ranked = chosen.join(spelled, ["lang", "path"]).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
