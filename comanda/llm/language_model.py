"""Log probability of texts by prediction by partial matching.

A word is first predicted by the text so far. An escape from that leads to what
the training texts say of it, by how often they used it and byte by byte,
whichever has predicted the text better: a trie holds how often each byte followed the bytes before it in the
running text, across words; the longest known context predicts first, and an
escape leads to the next shorter one, without the bytes that the longer one has
already ruled out.

A byte's probability follows from itself and the bytes before it, together a
gram. Texts are worked on by chunks: a chunk sends each of its distinct words
and grams once, however often its texts use it. Grams meet in buckets by the
last bytes of their context, so that a bucket holds all that it takes to predict
them, and the trie is never in one place. Words meet in buckets by their hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.words import LOWER, hash_words, mix, runs, slices, word_spans
from comanda.sources.snapshots import materialize

ORDER = 6
#: Contexts of so many bytes and more are dealt to buckets; how many shorter ones there are is bounded by the bytes they can hold.
SHORT = 3
BUCKETS = 1024
#: Running text is counted in slices of about so many words, and scored in smaller ones, which bounds memory.
COUNT_WORDS = 1 << 21
SCORE_WORDS = 1 << 16
#: A chunk has texts of about so many bytes at most, or one longer text.
CHUNK_BYTES = 1 << 25
#: How much likelier than a new word an escape from the text so far is.
ESCAPE = 6


class Spelling(NamedTuple):
    """Of each distinct word with the space after it: its length, first and last bytes; and the grams within words, with their words."""

    length: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    inner: np.ndarray
    owners: np.ndarray


class Trie(NamedTuple):
    """Sorted (context, next byte) keys with counts; for each context its total, its bytes, and their total one order below."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    below: np.ndarray


def _gather(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings cut out of ``data``, lower-cased."""
    ends = np.append(0, np.cumsum(lengths))
    at = np.arange(ends[-1]) + np.repeat(begins - ends[:-1], lengths)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(LOWER[data[at]])])


def _spell(words: pa.Array) -> Spelling:
    """The spelling of ``words`` and of two more tokens: a text's end, which is a space, and the spaces before a text."""
    words = pa.concat_arrays([words.cast(pa.large_binary()), pa.array([b"", b" " * (ORDER - 1)], pa.large_binary())])
    length = np.diff(np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1]) + 1
    begins = 1 + np.cumsum(length) - length
    last = begins + length - 1
    letters = np.full(1 + length.sum(), 32, np.uint8)
    inside = np.ones(len(letters), bool)
    inside[0] = inside[last] = False
    letters[inside] = np.frombuffer(words.buffers()[2], np.uint8)[: inside.sum()]
    heads, tails = np.zeros(len(length), np.uint64), np.zeros(len(length), np.uint64)
    for k in range(ORDER):
        heads = heads << np.uint64(8) | np.where(length > k, letters[np.minimum(begins + k, last)], 0).astype(np.uint64)
        tails |= np.where(length > k, letters[np.maximum(last - k, begins)], 0).astype(np.uint64) << np.uint64(8 * k)
    # The space before a word is part of its first gram.
    within = np.maximum(0, length - ORDER + 1)
    within[-1] = 0
    at = np.arange(within.sum()) + np.repeat(begins - 1 - np.cumsum(within) + within, within)
    inner = np.zeros(len(at), np.uint64)
    for k in range(ORDER + 1):
        inner = inner << np.uint64(8) | letters[at + k]
    return Spelling(length, heads, tails, inner, np.repeat(np.arange(len(length)), within))


def _run_on(spelled: Spelling, codes: np.ndarray, sizes: np.ndarray, most: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of texts, given as word numbers, of about ``most`` words, with their tokens and the bytes before each token's own space.

    Every word is followed by a space and every text by one more, its end.
    Spaces stand before a text as context.
    """
    end, start = len(spelled.length) - 2, len(spelled.length) - 1
    cuts, a = np.append(0, np.cumsum(sizes)), 0
    while a < len(sizes):
        b = min(len(sizes), max(a + 1, int(np.searchsorted(cuts, cuts[a] + most, "right")) - 1))
        last = np.cumsum(sizes[a:b] + 2) - 1
        first = last - sizes[a:b] - 1
        word = np.ones(last[-1] + 1, bool)
        word[first] = word[last] = False
        tokens = np.empty(len(word), np.int32)
        tokens[first], tokens[last], tokens[word] = start, end, codes[cuts[a] : cuts[b]]
        before, held = spelled.tails[np.roll(tokens, 1)], np.minimum(spelled.length, ORDER).astype(np.uint8)[np.roll(tokens, 1)]
        # A word and its space are two bytes or more.
        for back in range(2, ORDER // 2 + 1):
            short = np.flatnonzero(held < ORDER)
            other = tokens[short - back]
            before[short] |= spelled.tails[other] << (held[short].astype(np.uint64) * np.uint64(8))
            held[short] += np.minimum(spelled.length[other], ORDER).astype(np.uint8)
        coded = tokens != start
        yield slice(a, b), tokens[coded], before[coded] >> np.uint64(8)
        a = b


def _openings(spelled: Spelling, tokens: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place in a token whose gram reaches further back: the tokens that have it, and their grams without the space between."""
    length, heads = np.minimum(spelled.length, ORDER).astype(np.uint8)[tokens], spelled.heads[tokens]
    for place in range(ORDER - 1):
        here = np.flatnonzero(length > place)
        if not len(here):
            return
        letters = before[here] << np.uint64(8 * (place + 1)) | heads[here] >> np.uint64(8 * (ORDER - 1 - place))
        yield place, here, letters & np.uint64((1 << (8 * ORDER)) - 1)


def _with_space(letters: np.ndarray, place: int) -> np.ndarray:
    """Grams, given without the space that precedes their last ``place + 1`` bytes."""
    own = letters & np.uint64((1 << (8 * (place + 1))) - 1)
    return (letters ^ own) << np.uint64(8) | np.uint64(32 << (8 * (place + 1))) | own


def _tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _grams(words: pa.Array, codes: np.ndarray, sizes: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of all texts by bucket, their uses in training texts, and the buckets' offsets."""
    spelled = _spell(words)
    # Grams within a word are the same wherever it stands.
    uses = np.bincount(codes[np.repeat(train, sizes)], minlength=len(spelled.length))
    keys, counts = [spelled.inner], [uses[spelled.owners]]
    for texts, tokens, before in _run_on(spelled, codes, sizes, COUNT_WORDS):
        learned = np.repeat(train[texts], sizes[texts] + 1)
        for place, here, letters in _openings(spelled, tokens, before):
            letters = np.sort(letters << np.uint64(1) | learned[here])
            first = np.flatnonzero(np.append(True, letters[1:] >> np.uint64(1) != letters[:-1] >> np.uint64(1)))
            keys.append(_with_space(letters[first] >> np.uint64(1), place))
            counts.append(np.add.reduceat((letters & np.uint64(1)).astype(np.int64), first))
    key, count = _tally(np.concatenate(keys), np.concatenate(counts))
    bucket = (mix((key >> np.uint64(8)) & np.uint64((1 << (8 * SHORT)) - 1)) % np.uint64(BUCKETS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    return key[order], count[order].astype(np.int64), np.append(0, np.cumsum(np.bincount(bucket, minlength=BUCKETS)))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as all their first bytes, all their second ones and so on, compressed."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: str = "<u8") -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where their texts pass ``CHUNK_BYTES``."""
    for batch in batches:
        ends, row = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64), 0
        while row < batch.num_rows:
            held = int(ends[row - 1]) if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, held + CHUNK_BYTES, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def _deal(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The order of words, given with spaces between, by bucket, and the buckets' offsets."""
    hashes, _ = hash_words(np.frombuffer(words, np.uint8), np.array([0, len(words)]))
    bucket = (hashes % np.uint64(BUCKETS)).astype(np.uint16)
    return np.argsort(bucket, kind="stable"), np.append(0, np.cumsum(np.bincount(bucket, minlength=BUCKETS)))


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of five kinds for each chunk: its distinct words, texts as word numbers, buckets of grams and of words with their uses in training texts, and the ends of grams."""
    part = TaskContext.get().partitionId()
    names = ["chunk", "kind", "number", "keys", "uses", "id", "held_out", "words"]
    for chunk, batch in enumerate(_chunks(batches)):
        chunk = (part << 32) + chunk
        numbers, firsts, sizes = [], [], []
        for _, data, ends in slices(batch, "text"):
            words, bounds = hash_words(data, ends)
            begins, _ = word_spans(data, ends)
            known, first, number = np.unique(words, return_index=True, return_inverse=True)
            stop = np.minimum(np.append(begins[1:], len(data)), ends[np.searchsorted(ends, begins, "right")])
            length = (stop - begins)[first]
            # White space after a word is cut off: count back from the next word.
            tail = data[stop[first] - 1] if len(first) else np.zeros(0, np.uint8)
            while (loose := np.isin(tail, (9, 10, 11, 12, 13, 32))).any():
                length[loose] -= 1
                tail = data[begins[first] + length - 1]
            numbers.append(number.astype(np.int32))
            firsts.append((known, _gather(data, begins[first], length)))
            sizes.append(np.diff(bounds))
        size = np.concatenate(sizes)
        train = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        known, where = np.unique(np.concatenate([k for k, _ in firsts]), return_index=True)
        number = np.concatenate([np.searchsorted(known, k).astype(np.int32)[w] for (k, _), w in zip(firsts, numbers)])
        del numbers
        n = np.bincount(number, minlength=len(known))
        # Frequent words get small numbers, which take less room.
        rank = np.empty(len(known), np.int32)
        rank[np.argsort(-n, kind="stable")] = np.arange(len(known))
        number = rank[number]
        uses = np.bincount(number[np.repeat(train, size)], minlength=len(known))
        spelled = pa.concat_arrays([w for _, w in firsts]).take(pa.array(where[np.argsort(rank)])).cast(pa.binary())
        none = lambda k, kind: pa.nulls(k, kind)

        def rows(kind: int, numbers: np.ndarray, keys: list[bytes], uses: list[bytes]) -> pa.RecordBatch:
            k = len(numbers)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(k, chunk)), pa.array(np.full(k, kind)), pa.array(numbers), pa.array(keys, pa.binary()), none(k, pa.int64()),
                 none(k, pa.int64()), none(k, pa.bool_()), pa.array(uses, pa.binary())], names)

        listed = spelled.to_pylist()
        joined = b" ".join(listed)
        yield rows(0, np.zeros(1, np.int64), [_pack(np.frombuffer(joined, np.uint8))], [None])
        order, cuts = _deal(joined)
        full, dealt, uses = np.flatnonzero(np.diff(cuts)), [listed[i] for i in order.tolist()], uses[order]
        yield rows(4, full, [b" ".join(dealt[cuts[i] : cuts[i + 1]]) for i in full], [_pack(uses[cuts[i] : cuts[i + 1]]) for i in full])
        del listed, dealt, joined
        cuts, codes = np.append(0, np.cumsum(size)), number.astype("<i4")
        del words, firsts, number
        k = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(k, chunk)), pa.array(np.ones(k, np.int64)), pa.array(np.arange(k)), none(k, pa.binary()), none(k, pa.int64()),
             batch.column("id"), batch.column("held_out"), pa.array([_pack(codes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], names)
        grams, learned, cuts = _grams(spelled, codes, size, train)
        full = np.flatnonzero(np.diff(cuts))
        yield rows(
            2, full, [_pack(np.diff(grams[cuts[i] : cuts[i + 1]], prepend=np.uint64(0))) for i in full],
            [_pack(learned[cuts[i] : cuts[i + 1]]) for i in full])
        short, n = _tally(grams & np.uint64((1 << (8 * SHORT)) - 1), learned)
        k = len(short)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(k, chunk)), pa.array(np.full(k, 3)), pa.array(short.astype(np.int64)), none(k, pa.binary()), pa.array(n),
             none(k, pa.int64()), none(k, pa.bool_()), none(k, pa.binary())], names)


def _key(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of each gram's context and its byte, with the order itself, as one number."""
    return (grams & np.uint64((1 << (8 * (order + 1))) - 1)) | np.uint64(order << (8 * (order + 1)))


def followers(grams: np.ndarray, counts: np.ndarray, orders: range) -> tuple[np.ndarray, np.ndarray]:
    """(context, byte) keys of some orders and how often training texts have them."""
    grams, counts = grams[counts > 0], counts[counts > 0]
    found = [_tally(_key(grams, order), counts) for order in orders]
    return np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])


def build_trie(keys: np.ndarray, counts: np.ndarray) -> Trie:
    """The trie of (context, byte) keys and their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order].astype(float)
    contexts, first, kinds = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
    totals = np.add.reduceat(counts, first) if len(counts) else counts
    # The same byte after the same bytes but the first: contexts are (order, bytes), most significant first.
    shorter = np.zeros_like(keys)
    for k in range(1, ORDER + 1):
        own = (keys >> np.uint64(8 * (k + 1))) == k
        shorter[own] = (keys[own] & np.uint64((1 << (8 * k)) - 1)) | (np.uint64(k - 1) << np.uint64(8 * k))
    at = np.minimum(np.searchsorted(keys, shorter), max(0, len(keys) - 1))
    same = np.where(keys[at] == shorter, counts[at], 0) if len(keys) else counts
    return Trie(keys, counts, contexts, totals, kinds.astype(float), np.add.reduceat(same, first) if len(same) else same)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def byte_costs(trie: Trie, grams: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's last byte after the others."""
    left = np.arange(len(grams))
    cost = np.zeros(len(grams))
    # What the last context that was escaped from rules out in the next one.
    ruled_total, ruled_kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for order in range(ORDER, -1, -1):
        key = _key(grams[left], order)
        c, known = _find(trie.contexts, key >> np.uint64(8))
        at, key, c = left[known], key[known], c[known]
        total, kinds = np.maximum(0, trie.totals[c] - ruled_total[at]), np.maximum(0, trie.kinds[c] - ruled_kinds[at])
        k, hit = _find(trie.keys, key)
        cost[at[hit]] += np.log10(trie.counts[k[hit]] / (total + kinds)[hit])
        miss = ~hit & (kinds > 0)
        cost[at[miss]] += np.log10(kinds[miss] / (total + kinds)[miss])
        ruled_total[at], ruled_kinds[at] = trie.below[c], trie.kinds[c]
        done = np.zeros(len(grams), bool)
        done[at[hit]] = True
        left = left[~done[left]]
    cost[left] -= np.log10(np.maximum(1, 256 - ruled_kinds[left]))
    return cost


def token_chances(spelled: Spelling, known: np.ndarray, costs: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """What gives tokens' probabilities after the bytes before them, by the ``costs`` of all their grams, the sorted ``known``."""
    order = np.argsort(spelled.inner)
    inner = np.bincount(spelled.owners[order], costs[np.searchsorted(known, spelled.inner[order])], len(spelled.length)).astype(float)

    def chances(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        cost = inner[tokens]
        for a in range(0, len(tokens), 1 << 16):
            part = cost[a : a + (1 << 16)]
            for place, here, letters in _openings(spelled, tokens[a : a + (1 << 16)], before[a : a + (1 << 16)]):
                # Six bytes leave room for a token's number, so that plain sorting brings equal grams together.
                letters = np.sort(letters << np.uint64(16) | here.astype(np.uint64))
                here = (letters & np.uint64(0xFFFF)).astype(np.int64)
                letters >>= np.uint64(16)
                new = np.append(True, letters[1:] != letters[:-1])
                found = costs[np.searchsorted(known, _with_space(letters[new], place))]
                part[here] += found[np.cumsum(new) - 1]
        return 10**cost

    return chances


def _sum_before(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each token the sum over those before it in its text; texts begin at ``first``."""
    sums = np.cumsum(values) - values
    return sums - np.repeat(sums[first], size)


def adaptive_costs(tokens: np.ndarray, chances: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log10 probabilities of texts that learn their own words; each ends with a token of its own.

    ``chances`` are the tokens' probabilities by the training texts. The escape
    to them is as likely as a new word has been so far.
    """
    place = np.arange(len(tokens)) - np.repeat(first, size)
    key = np.repeat(np.arange(len(first)), size) << 32 | tokens
    order = np.argsort(key, kind="stable")
    run = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    earlier = np.empty(len(tokens), np.int64)
    earlier[order] = np.arange(len(tokens)) - np.repeat(run, np.diff(run, append=len(tokens)))
    kinds = ESCAPE * _sum_before((earlier == 0).astype(np.int64), first, size)
    mixed = np.where(place == 0, chances, (earlier + kinds * chances) / np.maximum(1, place + kinds))
    return np.add.reduceat(np.log10(np.maximum(mixed, 1e-300)), first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often all training texts use each chunk's words in a bucket, in their order; a bucket's first row has its sums."""
    for group in runs(batches, ["number"]):
        words = [x.split() for x in group.column("keys").to_pylist()]
        cuts = np.cumsum([len(w) for w in words])
        found = pa.array([w for part in words for w in part], pa.large_binary()).dictionary_encode().indices.to_numpy()
        uses = np.bincount(found, np.concatenate([_unpack(x) for x in group.column("words").to_pylist()])).astype(np.int64)
        sums = [uses.sum(), (uses > 0).sum(), (uses == 1).sum(), (uses == 2).sum()]
        yield pa.RecordBatch.from_arrays(
            [group.column("chunk").combine_chunks(), group.column("number").combine_chunks(), pa.array([_pack(uses[f]) for f in np.split(found, cuts[:-1])], pa.binary()),
             *(pa.array(np.append(x, np.zeros(len(words) - 1, np.int64))) for x in sums)], ["chunk", "number", "words", "total", "kinds", "once", "twice"])


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, held_out: str = "false") -> DataFrame:
    """Log10 probability of every whole text, learned from those for which ``held_out`` is not true.

    Tokens are lower-cased words, then one end. Returns a row for each row of
    ``docs``: ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training texts), ``train_tokens`` (all of those), ``base_score`` (by word
    counts plus one) and ``score`` (by partial matching, learning on within each text). Null, empty and blank
    texts have the end alone. Ids are passed on as they are, and rows that
    repeat an id count each for itself; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    coded = materialize(rows.mapInArrow(
        _code, "chunk long, kind long, number long, keys binary, uses long, id long, held_out boolean, words binary"), "coded_texts")
    ends = coded.where("kind = 1 and not held_out").count()
    dealt = lambda kind: coded.where(F.col("kind") == kind).select("chunk", "number", "keys", "words").repartition("number").sortWithinPartitions("number")
    counts = materialize(dealt(4).mapInArrow(
        _count, "chunk long, number long, words binary, total long, kinds long, once long, twice long"), "word_counts")
    n, v, once, twice = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "kinds", "once", "twice"))).first()
    n, v = n + ends, v + (ends > 0)
    # What each word's count gives up to the escape, as the words seen once and twice suggest.
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def blend(uses: np.ndarray, by_bytes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Probabilities of texts' tokens, seen ``uses`` times, that the trie gives ``by_bytes``."""
        by_bytes = np.maximum(by_bytes, 1e-300)
        if not n:
            return by_bytes
        by_uses = np.maximum((np.maximum(0, uses - discount) + discount * v * by_bytes) / n, 1e-300)
        # Each way counts by how well it has predicted the text so far.
        lead = _sum_before(np.log(by_bytes / by_uses), first, size)
        weight = 1 / (1 + np.exp(-np.clip(lead, -700, 700)))
        return weight * by_bytes + (1 - weight) * by_uses

    short = coded.where("kind = 3").groupBy("number").agg(F.sum("uses").alias("uses")).where("uses > 0").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        followers(short["number"].to_numpy().astype(np.uint64), short["uses"].to_numpy(), range(SHORT)))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The costs of each chunk's grams in a bucket, in their order."""
        for group in runs(batches, ["number"]):
            grams = [np.cumsum(_unpack(x), dtype=np.uint64) for x in group.column("keys").to_pylist()]
            uses = np.concatenate([_unpack(x) for x in group.column("words").to_pylist()]).astype(np.int64)
            known, uses = _tally(np.concatenate(grams), uses)
            keys, found = followers(known, uses, range(SHORT, ORDER + 1))
            trie = build_trie(np.concatenate([shared.value[0], keys]), np.concatenate([shared.value[1], found]))
            costs = byte_costs(trie, known).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [group.column("chunk").combine_chunks(), group.column("number").combine_chunks(),
                 pa.array([_pack(costs[np.searchsorted(known, g)]) for g in grams], pa.binary())], ["chunk", "number", "words"])

    def sent(rows: DataFrame, kind: int) -> DataFrame:
        kept = {"chunk": "long", "kind": "long", "number": "long", "keys": "binary", "id": "long", "held_out": "boolean", "words": "binary"}
        rows = rows.withColumn("kind", F.lit(kind))
        return rows.select(*((F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in kept.items()))

    costs = dealt(2).mapInArrow(cost, "chunk long, number long, words binary")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["chunk", "kind"]):
            kind = group.column("kind")[0].as_py()
            if kind == 0:
                # Every chunk begins with its words; without any it has no uses.
                joined = _unpack(group.column("keys")[0].as_py(), "u1").tobytes()
                words, uses = pa.array(joined.split(), pa.binary()), np.zeros(0)
                continue
            if kind == 1:
                uses = np.empty(len(words))
                uses[_deal(joined)[0]] = np.concatenate([_unpack(x) for x in group.column("words").to_pylist()])
                continue
            if kind == 2:
                costs = np.concatenate([_unpack(x, "<f4") for x in group.column("words").to_pylist()])
                continue
            codes = [_unpack(w, "<i4") for w in group.column("words").to_pylist()]
            size, codes = np.array([len(w) for w in codes]), np.concatenate(codes)
            # Sorted here, as a hash table would take several times the room.
            known, spelled = _grams(words, codes, size, np.zeros(len(size), bool))[0], _spell(words)
            order = np.argsort(known)
            known, costs = known[order], costs[order]
            del order
            chances = token_chances(spelled, known, costs)
            seen = np.append(uses, ends)
            base = np.log10((seen + 1) / (n + v + 1))
            for rows, tokens, before in _run_on(spelled, codes, size, SCORE_WORDS):
                length = size[rows] + 1
                first = np.cumsum(length) - length
                chance = blend(seen[tokens], chances(tokens, before), first, length)
                part = group.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").combine_chunks(), part.column("held_out").combine_chunks(), pa.array(length),
                     pa.array(np.add.reduceat((seen[tokens] > 0).astype(np.int64), first)), pa.array(np.full(len(first), n)),
                     pa.array(np.add.reduceat(base[tokens], first)), pa.array(adaptive_costs(tokens, chance, first, length))],
                    [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    met = sent(coded.where("kind = 0"), 0).union(sent(counts, 1)).union(sent(costs, 2)).union(sent(coded.where("kind = 1"), 3))
    met = met.repartition("chunk").sortWithinPartitions("chunk", "kind", "number")
    return met.mapInArrow(add, f"`{id_col}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
