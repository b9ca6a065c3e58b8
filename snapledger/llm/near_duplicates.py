"""Near-duplicate documents by weighted MinHash, banding and exact verification.

Texts are sets of five-word shingles, weighted a little by how often each occurs.  In
the signature (ProbMinHash) every shingle arrives at random registers at a
rate given by its weight, and a register keeps its first arrival.  Two
signatures agree in a register with the probability Jaccard similarity.
Texts that agree in a whole band of registers are compared exactly, and the
verified links are joined to classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import read_corpus_table, saved, text_or_empty
from snapledger.llm.components import connected_components
from snapledger.session import checked_broadcast

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
# A shingle's weight grows from 1 to at most 1 more than this with its count.  Links are verified
# without weights, so a passage that only one copy repeats must not keep the two apart.
MOST_EXTRA = 0.25
# In a bucket of up to this many texts all pairs are candidates.  In a larger one every text
# is compared with so many leaders first.
SMALL_BUCKET = 64
LEADERS = 8
# Bits of a text's parity map, see ``_pairs``.
PARITY_BITS = 512

# Texts are sketched together in blocks of up to this many bytes and documents.
BLOCK_BYTES, BLOCK_DOCS = 1 << 17, 4096
# Of a shingle's hash 52 bits are kept; the document's place in its block stands above them.
HASH_BITS = 52

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_POWERS = np.cumprod(np.full(4096, _BASE), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    """A random number per byte; 0 for separators, equal ones for both cases of a letter."""
    values = _mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
    values[65:91] = values[97:123]
    letters = np.zeros(256, dtype=bool)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        letters[low:high] = True
    return np.where(letters, values, np.uint64(0))


_BYTES = _byte_values()
_LETTERS = _BYTES != 0


def shingle_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and hash of every run of ``SHINGLE`` words.

    A text with fewer words has one shingle of all its words, and one without
    words has none.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts), dtype=np.uint8)
    letter = _LETTERS[data]
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    # A word reaches to the start of the next one; separators add nothing to its hash.
    data = data[starts[0]:]
    offsets = np.arange(len(data)) - np.repeat(
        starts - starts[0], np.diff(starts, append=starts[0] + len(data)))
    words = _mix(np.add.reduceat(
        _BYTES[data] * _POWERS[offsets & (len(_POWERS) - 1)], starts - starts[0]))
    text_starts = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    owner = np.searchsorted(text_starts, starts, side="right") - 1

    def combine(runs: list[np.ndarray]) -> np.ndarray:
        hashes = runs[0].copy()
        for run in runs[1:]:
            hashes *= _BASE
            hashes += run
        return _mix(hashes)

    n = len(words) - SHINGLE + 1
    inside = np.flatnonzero(owner[:max(n, 0)] == owner[SHINGLE - 1:])
    owners, hashes = [owner[inside]], [combine([words[inside + i] for i in range(SHINGLE)])]
    texts_seen, begin, count = np.unique(owner, return_index=True, return_counts=True)
    for i in np.flatnonzero(count < SHINGLE):
        owners.append(texts_seen[i:i + 1])
        hashes.append(combine([words[j:j + 1] for j in range(begin[i], begin[i] + count[i])]))
    return np.concatenate(owners), np.concatenate(hashes)


def prob_min_hash(owner: np.ndarray, items: np.ndarray, weights: np.ndarray,
                  n_texts: int, registers: int) -> np.ndarray:
    """Per text, the first of its items to arrive at every register.

    Item i arrives at random registers at times with exponential gaps of mean
    1/weight.  An item is done once its time exceeds the latest first arrival
    at its text's registers, as it can't win one any more.
    """
    first = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, dtype=np.uint64)
    times, drawn, block = np.zeros(len(items)), 0, 1
    while len(items):
        turns = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _GOLDEN
        noise = _mix(items[:, None] + turns)
        gaps = -np.log(((noise >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53)
        arrivals = times[:, None] + np.cumsum(gaps / weights[:, None], axis=1)
        # The bits that the time doesn't use choose the register.
        places = owner[:, None] * registers + (
            (noise & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, places.ravel(), arrivals.ravel())
        won, turn = np.nonzero(first[places] == arrivals)
        winner[places[won, turn]] = items[won]
        latest = first.reshape(n_texts, registers).max(axis=1)
        active = np.flatnonzero(arrivals[:, -1] < latest[owner])
        owner, items, weights = owner[active], items[active], weights[active]
        times, drawn = arrivals[active, -1], drawn + block
        if drawn > 2:  # what is left are the items of short texts, which must fill all registers
            block *= 2
    return winner.reshape(n_texts, registers)


def _sketch_texts(texts: list[bytes]) -> tuple[list, list, np.ndarray]:
    """Per text the hashes of its bands, its distinct shingles as 32-bit hashes, and their parity.

    Every shingle flips one of the ``PARITY_BITS`` bits of the parity map.
    """
    owner, hashes = shingle_hashes(texts)
    bits = np.uint64(HASH_BITS)
    keys = np.sort(owner.astype(np.uint64) << bits | hashes >> np.uint64(64 - HASH_BITS))
    begin = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts, keys = np.diff(begin, append=len(keys)), keys[begin]
    owner, items = (keys >> bits).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)
    rows = prob_min_hash(owner, items, 1 + MOST_EXTRA * (1 - 1 / counts), len(texts), BANDS * ROWS)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN
    for i in range(ROWS):
        bands = _mix(bands + rows.reshape(len(texts), BANDS, ROWS)[:, :, i])
    short = keys >> np.uint64(HASH_BITS - 32)  # still in order of text and hash
    short = short[np.flatnonzero(np.diff(short, prepend=~short[:1]))]
    ends = np.searchsorted(short >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
    values = short.astype(np.uint32).view(np.int32)
    sets = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
    empty = np.zeros(0, dtype=np.int64)
    bit = (short >> np.uint64(32)) * np.uint64(PARITY_BITS) + short % np.uint64(PARITY_BITS)
    flips = np.bincount(bit.astype(np.int64), minlength=len(texts) * PARITY_BITS)
    parity = np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(len(texts), -1)
    return ([row.view(np.int64) if len(x) else empty for row, x in zip(bands, sets)], sets,
            parity)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts of every batch by their bands and shingles."""
    def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
        offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts), kind))

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        start = 0
        while start < batch.num_rows:
            block, size = [], 0
            while (start + len(block) < batch.num_rows and size < BLOCK_BYTES
                   and len(block) < BLOCK_DOCS):
                block.append(texts[start + len(block)].as_py())
                size += len(block[-1])
            bands, sets, parity = _sketch_texts(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(block)),
                 batch.column("node").slice(start, len(block)),
                 lists(bands, pa.int64()), lists(sets, pa.int32()), lists(parity, pa.int64())],
                ["doc_id", "node", "bands", "shingles", "parity"])
            start += len(block)


def text_key(text: Column) -> Column:
    """16 bytes that are equal for texts with the same words, whatever stands between them."""
    return F.unhex(F.md5(F.regexp_replace(
        F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")))


def verified_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets have a Jaccard similarity of ``SIMILARITY``."""
    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(x, "a").join(y, "b")
            .select("a", "b", shared.alias("n"), (F.size("x") + F.size("y")).alias("m"))
            .where(F.col("n") >= SIMILARITY * (F.col("m") - F.col("n"))).select("a", "b"))


def linkable_texts(sets: DataFrame) -> DataFrame:
    """(node, size, shared, parity) of the texts of ``sets`` that may be similar to another one.

    ``shared`` counts the shingles that any other text has too.  No text can
    have more in common with this one, so a text with many shingles of its own
    is ruled out without comparing it with anything.  Each shingle is counted
    once, so this work is linear in the texts.
    """
    # A shingle that one text holds leads back to it by the least (only) text id.
    key = F.xxhash64("node")
    own = (sets.select(key.alias("key"), F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"))
           .where("n = 1").groupBy("key").agg(F.count(F.lit(1)).alias("own")))
    size = F.size("shingles")
    return (sets.select("node", "parity", key.alias("key"), size.alias("size")).join(own, "key", "left")
            .select("node", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("shared"),
                    "parity")
            .where(F.col("shared") >= SIMILARITY * F.col("size")))


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of different labels that share a bucket and may be similar.

    Two bounds rule out pairs without reading their shingles, and never a
    similar pair: the shingles that other texts have too, and the parity maps.
    Every bit in which two maps differ stands for a shingle that only one of
    the texts has.  The maps of texts with thousands of shingles say little.
    """
    x, y = left.alias("x"), right.alias("y")
    most_shared = F.least("x.shared", "y.shared")
    may_link = ((1 + SIMILARITY) * most_shared + 1e-6
                >= SIMILARITY * (F.col("x.size") + F.col("y.size")))
    differing = sum((F.bit_count(F.get("x.parity", F.lit(i)).bitwiseXOR(
        F.get("y.parity", F.lit(i)))) for i in range(PARITY_BITS // 64)), F.lit(0))
    may_link &= ((1 + SIMILARITY) * differing
                 <= (1 - SIMILARITY) * (F.col("x.size") + F.col("y.size")) + 1e-6)
    return (x.join(y, (F.col("x.bucket") == F.col("y.bucket"))
                   & (F.col("x.label") != F.col("y.label")) & may_link)
            .select(F.least("x.node", "y.node").alias("a"),
                    F.greatest("x.node", "y.node").alias("b")).distinct())


def find_links(sketches: DataFrame) -> DataFrame:
    """Verified links that join all similar texts sharing a bucket to the right classes.

    Small buckets compare all their texts.  In a large one a few leaders are
    compared with all texts; texts that links have joined then carry one
    label.  Texts outside the bucket's most common label are compared with all
    texts of other labels, so every pair is either compared or already joined.
    The cost is the size of a bucket times the number of its texts outside its
    largest class.
    """
    texts = sketches.where(F.size("bands") > 0)
    members = texts.select("node", "bands").dropDuplicates(["node"]).select(
        "node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(members.join(sizes, "bucket"), "buckets")
    sets = saved(texts.select("node", "shingles", "parity").join(
        checked_broadcast(members.select("node").distinct()), "node", "left_semi")
        .dropDuplicates(["node"]), "shingle_sets")
    members = saved(members.join(linkable_texts(sets), "node")
                    .withColumn("label", F.col("node")), "linkable_texts")
    small = members.where(F.col("n") <= SMALL_BUCKET)
    links = saved(verified_links(saved(_pairs(small, small), "pairs"), sets), "links")
    # Texts in the middle of a group of copies meet many others in many buckets.  They lead,
    # as they link most texts at once, and are the same ones in all buckets of the group.
    large = members.where(F.col("n") > SMALL_BUCKET)
    large = saved(large.join(large.groupBy("node").agg(F.sum("n").alias("met")), "node"),
                  "large_buckets")
    if large.isEmpty():
        return links
    leaders = large.groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(LEADERS)).alias("slot")).agg(
        F.max(F.struct("met", "node", "size", "shared", "parity", "label")).alias("top")).select(
        "bucket", "top.*")
    led = verified_links(saved(_pairs(leaders, large), "pairs"), sets)
    roots = saved(connected_components(links.unionByName(led)), "roots")
    links = roots.toDF("a", "b")
    labels = roots.withColumnRenamed("root", "label")
    large = saved(large.drop("label").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")), "large_buckets")
    main = (large.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"))
            .select("bucket", F.col("main.label").alias("main")))
    rest = large.join(main, "bucket").where("label != main")
    return links.unionByName(verified_links(saved(_pairs(rest, large), "pairs"), sets))


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The class of near-duplicates of every document (one row out per row in).

    Columns: doc_id, node (the text's key), root (the class's key), class_id
    (smallest doc_id of the class) and class_size (its rows).  Texts of fewer than five words match
    only equal ones.  Null texts and texts without words match nothing, and
    repeated rows fall into one class.  Other columns of ``docs`` are ignored.
    """
    text = text_or_empty(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                       text_key(text).alias("node"))
    kind = ("doc_id long, node binary, bands array<long>, shingles array<int>, "
            "parity array<long>")
    sketches = saved(rows.mapInArrow(_sketch, kind), "sketches")
    roots = connected_components(find_links(sketches))
    nodes = sketches.where(F.size("bands") > 0).groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    placed = saved(nodes.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), "first_id", "n"), "placed_texts")
    classes = placed.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("n").alias("class_size"))
    shared = placed.join(classes.where("class_size > 1"), "root").select(
        "node", "root", "class_id", "class_size")
    return sketches.select("doc_id", "node").join(
        checked_broadcast(saved(shared, "classes")), "node", "left").select(
        "doc_id", "node", "root",
        F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def keep_one_per_class(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``docs`` with one row of every class of near-duplicates; the columns stay.

    The row with the smallest id stays (any one of equal rows).
    """
    classes = saved(duplicate_classes(docs, id_column, text_column), "document_classes")
    # Documents without a twin need no choice: they are all but the listed ones.
    twins = classes.where("class_size > 1")
    chosen = twins.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("one")).select(
        F.col("one.doc_id").alias("one_id"), F.col("one.node").alias("one_node"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                        text_key(text_or_empty(text_column)).alias("node"))
    twin_nodes = twins.select("node").distinct()
    single = keyed.join(checked_broadcast(twin_nodes), "node", "left_anti")
    same = (F.col("doc_id").eqNullSafe(F.col("one_id"))) & (F.col("node") == F.col("one_node"))
    picked = keyed.join(checked_broadcast(chosen), same, "left_semi").dropDuplicates(
        ["doc_id", "node"])
    return single.select("row.*").unionByName(picked.select("row.*"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table: doc_id, class_id, class_size."""
    return duplicate_classes(read_corpus_table(spark, root, "documents")).drop("node", "root")
