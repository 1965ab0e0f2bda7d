"""Near-duplicate documents by SetSketch registers.

Each document's word shingles fill registers that hold exponentially spaced
truncated minima. Registers of two sets can be merged by their maximum, and
equal registers become likelier with the sets' similarity, so bands of
registers find candidates. Candidates are estimated jointly by likelihood and
confirmed on their full sets.

Documents with equal sets count as one from the start. Bands give each
document one link to the smallest one in its bucket, never all pairs; what
hangs together by such links is a family, and only within families are sets
compared. Large families are compared block by block over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.components import components
from comanda.llm.words import hash_shingles, hash_words, mix, odd_constants, runs, slices
from comanda.sources.snapshots import materialize

#: Ratio between register steps: close to 1, equal registers mean equal minima.
BASE = 1.02
BANDS = 24
ROWS = 5
REGISTERS = BANDS * ROWS
#: Shingles that one block of a family holds.
BLOCK_SHINGLES = 1 << 20


def registers(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers (documents x ``REGISTERS``) of non-empty sets.

    A register is ``floor(1 - log_BASE(x))`` of the least of the set's
    exponentially distributed hashes ``x``, truncated at 0.
    """
    out = np.empty((len(bounds) - 1, REGISTERS), np.uint16)
    for j, factor in enumerate(odd_constants(REGISTERS, 99)):
        least = np.minimum.reduceat(sets * factor, bounds[:-1])
        x = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
        out[:, j] = np.maximum(0, np.floor(1 - np.log(x) / np.log(BASE)))
    return out


def likely_similar(mine: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the likeliest similarity of one set with each other one is ``least`` or more.

    The likelihood of the counts of larger, smaller and equal registers has one
    peak, so its slope at ``least`` tells on which side the peak lies.
    """
    more = (mine > others).sum(1)
    less = (mine < others).sum(1)
    same = REGISTERS - more - less
    u = size / (size + sizes)
    v = 1 - u
    c = (BASE - 1) / BASE
    top = np.minimum(least, np.minimum(u / v, v / u))
    a, b = 1 - c * (u - v * top), 1 - c * (v - u * top)
    p_more, p_less = -np.log(a) / np.log(BASE), -np.log(b) / np.log(BASE)
    d_more, d_less = -c * v / a / np.log(BASE), -c * u / b / np.log(BASE)
    tiny = 1e-12
    slope = more * d_more / np.maximum(p_more, tiny) + less * d_less / np.maximum(p_less, tiny)
    slope -= same * (d_more + d_less) / np.maximum(1 - p_more - p_less, tiny)
    return slope >= 0


def _sketches(shingle: int, with_sets: bool):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, "text"):
                sets, bounds = hash_shingles(*hash_words(data, ends), shingle)
                sizes = np.diff(bounds)
                full = sizes > 0
                regs = np.zeros((len(sizes), REGISTERS), np.uint16)
                prints = np.zeros((2, len(sizes)), np.uint64)
                if full.any():
                    begins = np.append(bounds[:-1][full], len(sets))
                    regs[full] = registers(sets, begins)
                    for i, factor in enumerate(odd_constants(2, 3)):
                        prints[i, full] = np.add.reduceat(mix(sets * factor), begins[:-1])
                columns = {k: rows.column(k) for k in rows.schema.names if k != "text"}
                columns["n_shingles"] = pa.array(sizes.astype(np.int64))
                if with_sets:
                    columns["registers"] = pa.array([r.tobytes() for r in regs], pa.binary())
                    columns["shingles"] = pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                else:
                    columns["print_a"], columns["print_b"] = (pa.array(p.view(np.int64)) for p in prints)
                    keys = np.full((len(sizes), BANDS), 0, np.uint64)
                    for band, seed in enumerate(odd_constants(BANDS, 5)):
                        part = regs[:, band * ROWS : band * ROWS + ROWS].astype(np.uint64) * odd_constants(ROWS, 11)
                        keys[:, band] = mix(part.sum(1, dtype=np.uint64) + seed)
                    flat = pa.array(keys.reshape(-1).view(np.int64))
                    columns["bands"] = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), flat)
                yield pa.RecordBatch.from_pydict(columns)

    return sketch


def _links_within(percent: int, margin: float):
    """Links that hold a family's similar sets together, for rows of one or two of its blocks."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in runs(batches, ["family", "low", "high"]):
            ids = family.column("id").to_numpy()
            if len(ids) < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in family.column("shingles").to_pylist()]
            regs = np.frombuffer(b"".join(family.column("registers").to_pylist()), np.uint16).reshape(len(ids), -1)
            sizes = np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            known, place = np.unique(np.concatenate(sets), return_inverse=True)
            marked = np.zeros(len(known), bool)
            root = np.full(len(ids), -1)
            left = np.arange(len(ids))
            while len(left):
                # Spread from one set to all it reaches; sets already reached are not compared again.
                first, left = left[0], left[1:]
                root[first] = first
                queue = [first]
                while queue and len(left):
                    q = queue.pop()
                    fits = 100 * np.minimum(sizes[q], sizes[left]) >= percent * np.maximum(sizes[q], sizes[left])
                    near = np.flatnonzero(fits)
                    near = near[likely_similar(regs[q], regs[left[near]], sizes[q], sizes[left[near]], percent / 100 - margin)]
                    if not len(near):
                        continue
                    own = place[starts[q] : starts[q] + sizes[q]]
                    marked[own] = True
                    n = sizes[left[near]]
                    begins = np.cumsum(n) - n
                    at = np.arange(n.sum()) + np.repeat(starts[left[near]] - begins, n)
                    common = np.add.reduceat(marked[place[at]].astype(np.int64), begins)
                    marked[own] = False
                    linked = near[100 * common >= percent * (sizes[q] + n - common)]
                    root[left[linked]] = first
                    queue += left[linked].tolist()
                    left = np.delete(left, linked)
            other = root != np.arange(len(ids))
            yield pa.RecordBatch.from_pydict({"a": ids[other], "b": ids[root[other]]})

    return link


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word-shingle sets overlap by ``percent`` or more.

    Returns a row for each row of ``docs``: ``id_col``, ``n_shingles`` (size of
    its set), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether it is that one). Two sets are linked if
    ``100 * intersection >= percent * union``. A text with fewer than
    ``shingle`` words has its whole sequence as its one shingle. Null, empty
    and blank texts have an empty set and link with nothing. A null id is in no
    group: its component is null and it is kept. Rows that repeat an id share
    its group. Other columns are ignored.

    With 24 bands of 5 registers, a pair at 85 % overlap shares no band in less
    than one of a million cases, and one at 80 % in about one of ten thousand.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = materialize(
        texts.mapInArrow(_sketches(shingle, False), "id long, n_shingles long, print_a long, print_b long, bands array<long>"),
        "sketches")
    alike = ["print_a", "print_b", "n_shingles"]
    usable = sketched.where("n_shingles > 0 and id is not null")
    first = usable.groupBy(*alike).agg(F.min("id").alias("first"))
    copies = usable.select("id", *alike).join(first, alike).select("id", "first").where("id != first").distinct()
    banded = usable.join(first.select(F.col("first").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    family = materialize(
        components(banded.join(shared.select("band", "low"), "band").select(F.col("id").alias("a"), F.col("low").alias("b")))
        .select("id", F.col("component").alias("family")), "families")

    # A family's blocks hold about BLOCK_SHINGLES each; every two of them meet in one task.
    sized = family.join(sketched.select("id", "n_shingles"), "id").groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = texts.join(family.join(sized, "family"), "id").dropDuplicates(["id"])
    members = members.select("id", "text", "family", "blocks", block.alias("block"))
    sets = members.mapInArrow(
        _sketches(shingle, True),
        "id long, family long, blocks int, block int, n_shingles long, registers binary, shingles binary")
    spread = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "registers", "shingles")
    # Six standard deviations of an estimate from that many registers.
    margin = 6 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    links = (spread.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
             .mapInArrow(_links_within(percent, margin), "a long, b long"))

    # Copies follow the first of their kind.
    groups = components(links)
    of_first = copies.join(groups.select(F.col("id").alias("first"), "component"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component"))
    found = groups.unionByName(of_first)
    result = sketched.select("id", "n_shingles").join(found, "id", "left")
    group = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col), "n_shingles", group.alias("component_id"),
        F.coalesce(group == F.col("id"), F.lit(True)).alias("kept"))
