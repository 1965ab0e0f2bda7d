"""Near-duplicate vectors by product quantisation.

Vectors are dealt to coarse lists by their nearest centroid and coded by the
parts of what the centroid leaves over. Whole lists are packed into blocks, and
every two blocks meet once. There, vectors of one block search those lists of
the other that are close enough to their cell's border. With the coding error
known for each coded vector, none that could be similar enough is passed over,
and cosines in double precision decide.

Blocks are read from storage by each pair that needs them, so what is shuffled
and stored grows no faster than the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.components import components, local_roots
from comanda.sources.snapshots import materialize

PARTS = 8
WORDS = 256
MAX_LISTS = 4096
#: Vectors in a block, at most.
BLOCK = 8192
#: Bytes of vectors in a block, at most.
BLOCK_BYTES = 1 << 22
#: Distances, and pairs to confirm, that are held at once.
TABLE = 1 << 21


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    near = [np.argmin((centers**2).sum(1) - 2 * x[i : i + 4096] @ centers.T, axis=1) for i in range(0, len(x), 4096)]
    return np.concatenate(near) if near else np.zeros(0, np.int64)


def _centers(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows."""
    centers = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(x, centers)
        n = np.bincount(near, minlength=len(centers))
        sums = np.stack([np.bincount(near, x[:, j], len(centers)) for j in range(x.shape[1])], axis=1)
        centers[n > 0] = sums[n > 0] / n[n > 0, None]
    return centers


class Quantiser:
    """Coarse centroids and codebooks for the parts of residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.lists = _centers(sample, lists)
        rest = sample - self.lists[_nearest(sample, self.lists)]
        self.parts = [p for p in np.array_split(np.arange(sample.shape[1]), PARTS) if len(p)]
        self.books = [_centers(rest[:, p], WORDS) for p in self.parts]

    def code(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's list, and its code there."""
        of = _nearest(x, self.lists)
        rest = x - self.lists[of]
        return of, np.stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books)], axis=1).astype(np.uint8)

    def decode(self, of: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """What the codes stand for."""
        out = self.lists[of]
        for m, (p, b) in enumerate(zip(self.parts, self.books)):
            out[:, p] += b[codes[:, m]]
        return out

    def near(self, x: np.ndarray, own: np.ndarray, lists: np.ndarray, reach: float) -> np.ndarray:
        """Whether the border of each of ``lists`` is within ``reach`` of each vector, whose own list is ``own``."""
        to, at = self.lists[lists], self.lists[own]
        gap = (to**2).sum(1) - 2 * x @ to.T - ((at**2).sum(1) - 2 * np.einsum("ij,ij->i", x, at))[:, None]
        homes, home = np.unique(own, return_inverse=True)
        apart = np.stack([np.sqrt(((to - c) ** 2).sum(1)) for c in self.lists[homes]])
        return gap <= 2 * reach * apart[home] + 1e-9


def _unit(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled first by the largest number, so that squares neither overflow nor vanish."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


_BLOCK_COLUMNS = {"first": np.int64, "weight": np.int64, "list": np.int32, "codes": np.uint8, "v": None}


class _Block:
    """A block's vectors, as one side of a joined row holds them."""

    def __init__(self, batch: pa.RecordBatch, row: int, side: str, kind: type):
        read = lambda name: np.frombuffer(batch.column(f"{side}_{name}")[row].as_buffer(), _BLOCK_COLUMNS[name] or kind)
        self.number = batch.column(f"{side}_block")[row].as_py()
        self.first, self.weight, self.list = read("first"), read("weight"), read("list")
        self.codes = read("codes").reshape(len(self.first), -1)
        self.x = _unit(read("v").astype(np.float64).reshape(len(self.first), -1))


def _candidates(model: Quantiser, a: _Block, b: _Block, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``a`` and ``b`` whose vectors may lie within ``radius``: all that do are among them."""
    coded = model.decode(b.list, b.codes)
    error = np.sqrt(((b.x - coded) ** 2).sum(1))
    # |x - c| <= radius + error, solved for the product of x and c, with room for rounding in single precision.
    least = ((1 + (coded**2).sum(1) - (radius + error) ** 2) / 2 - 1e-4).astype(np.float32)
    x, coded = a.x.astype(np.float32), coded.astype(np.float32)
    starts = np.flatnonzero(np.r_[True, b.list[1:] != b.list[:-1]])
    near = model.near(a.x, a.list, b.list[starts], radius)
    for k, (start, stop) in enumerate(zip(starts, np.r_[starts[1:], len(b.list)])):
        searching = np.flatnonzero(near[:, k])
        step = max(1, TABLE // (stop - start))
        for i in range(0, len(searching), step):
            rows = searching[i : i + step]
            found = np.flatnonzero(x[rows] @ coded[start:stop].T >= least[start:stop])
            for j in range(0, len(found), TABLE // 16):
                row, column = np.divmod(found[j : j + TABLE // 16], stop - start)
                yield rows[row], column + start


def _join_blocks(model: Quantiser, cosine: float, radius: float, kind: type):
    """Rows (id, id, links found) of linked vectors, and links (a, b, 0) that hold the linked ones together."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (_Block(batch, row, side, kind) for side in "ab")
                same, n = a.number == b.number, len(a.first) + len(b.first)
                links, forest, waiting, held = np.zeros(n), np.arange(n), [], 0

                def settle() -> np.ndarray:
                    moved = np.flatnonzero(forest != np.arange(n))
                    i, j = (np.concatenate(p) for p in zip((moved, forest[moved]), *waiting))
                    return local_roots(i, j, n)

                for i, j in _candidates(model, a, b, radius):
                    good = np.einsum("ij,ij->i", a.x[i], b.x[j]) >= cosine
                    if same:
                        good &= i != j
                    i, j = i[good], j[good]
                    links[: len(a.first)] += np.bincount(i, b.weight[j], len(a.first))
                    if not same:
                        links[len(a.first) :] += np.bincount(j, a.weight[i], len(b.first))
                    waiting.append((i, j if same else j + len(a.first)))
                    held += len(i)
                    if held > TABLE:
                        forest, waiting, held = settle(), [], 0
                forest = settle()
                ids, some, moved = np.concatenate([a.first, b.first]), np.flatnonzero(links), np.flatnonzero(forest != np.arange(n))
                yield pa.RecordBatch.from_pydict({
                    "a": np.concatenate([ids[some], ids[moved]]), "b": np.concatenate([ids[some], ids[forest[moved]]]),
                    "links": np.concatenate([links[some].astype(np.int64), np.zeros(len(moved), np.int64)])})

    return link


def linked_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, cosine: float = 0.95, max_sample: int = 20_000,
) -> DataFrame:
    """How many vectors each one is similar to, and what hangs together by such links.

    Returns a row for each id: ``id_col``, ``n_links`` (other vectors with a
    cosine of at least ``cosine``), ``component_id`` (smallest id reachable,
    itself included) and ``kept`` (whether it is that one). Vectors that are
    null, zero, of another length than most, or hold null or non-finite numbers
    link with nothing. Of rows that repeat an id the smallest vector counts, and
    rows without an id are left out. Other columns are ignored.

    Codebooks are learned from at most about ``max_sample`` vectors, picked by a
    hash of their id; all vectors are coded and search. Equal vectors are one,
    with a weight; they are told by 128 bits of hashes. Memory and storage grow
    with the vectors at most, the time to compare them with their square.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    number = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.min(F.col(vector_col).cast(kind)).alias("v"))
    rows = rows.withColumn("v", F.when(number & F.exists("v", lambda x: x != 0), F.col("v")))
    all_rows = materialize(rows.select("id", "v", F.xxhash64("v").alias("k"), F.xxhash64(F.lit(1), "v").alias("m")), "vectors")
    usable = all_rows.where("v is not null")
    lengths = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return all_rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    size, n = lengths[0]
    usable = usable.where(F.size("v") == size)
    picked = usable if n <= max_sample else usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(1e6 * max_sample / n)))
    sample = np.unique(np.array([r.v for r in picked.select("v").collect()] or [usable.first().v], float), axis=0)
    sample = sample[np.random.default_rng(0).permutation(len(sample))]
    model = Quantiser(_unit(sample), min(MAX_LISTS, max(1, math.isqrt(n))))
    item = np.float32 if kind == "array<float>" else np.float64
    most = max(1, min(BLOCK, BLOCK_BYTES // (size * np.dtype(item).itemsize)))
    # Small tables are cut further, so that all cores get pairs of blocks.
    count = max(-(-n // most), min(-(-n // 256), math.isqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism) + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's list and code."""
        for b in batches:
            if b.num_rows:
                x = _matrix(b.column("v"))
                of, codes = model.code(_unit(x.astype(np.float64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of.astype(np.int32)), b.column("first"), b.column("weight"), pa.array([c.tobytes() for c in codes]), pa.array([v.tobytes() for v in x])],
                    ["list", "first", "weight", "codes", "v"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that follow each other as one row, with each column's values in one binary."""
        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            values = {c: rows.column(c).to_numpy().tobytes() if t not in (None, np.uint8) else b"".join(rows.column(c).to_pylist()) for c, t in _BLOCK_COLUMNS.items()}
            return pa.RecordBatch.from_pydict({c: [v] for c, v in values.items()})

        held, free = [], most
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, free))
                free -= held[-1].num_rows
                batch = batch.slice(held[-1].num_rows)
                if not free:
                    yield packed(held)
                    held, free = [], most
        if held:
            yield packed(held)

    folded = usable.groupBy("k", "m").agg(F.min(F.struct("id", "v")).alias("least"), F.count("*").alias("weight"))
    placed = folded.select(F.col("least.id").alias("first"), "weight", "least.v").mapInArrow(place, "list int, first long, weight long, codes binary, v binary")
    blocks = materialize(
        placed.repartitionByRange(count, "list", "first").sortWithinPartitions("list", "first").coalesce(count)
        .mapInArrow(pack, "first binary, weight binary, list binary, codes binary, v binary")
        .withColumn("block", F.monotonically_increasing_id()), "vector_blocks")
    a, b = (blocks.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "ab")
    # Of two blocks, a hash picks the one that searches, which spreads the pairs evenly.
    upward = F.xxhash64(F.least("a_block", "b_block"), F.greatest("a_block", "b_block")) % 2 == 0
    once = (F.col("a_block") == F.col("b_block")) | ((F.col("a_block") != F.col("b_block")) & ((F.col("a_block") < F.col("b_block")) == upward))
    # Joined without a shuffle or broadcast: each task reads the blocks of its pairs.
    pairs = a.hint("shuffle_replicate_nl").join(b, once)
    found = materialize(pairs.mapInArrow(_join_blocks(model, cosine, math.sqrt(max(0.0, 2 - 2 * cosine)), item), "a long, b long, links long"), "vector_links")
    links = found.where("links > 0").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = components(found.where("links = 0").select("a", "b")).withColumnRenamed("id", "first")
    firsts = usable.groupBy("k", "m").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    firsts = firsts.join(links, "first", "left").join(groups, "first", "left").select(
        "k", "m", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    joined = all_rows.select("id", "k", "m").join(firsts, ["k", "m"], "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
