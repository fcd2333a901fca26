"""SimHash near-duplicates, found by hashing the ball around every fingerprint."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.common import read_table, row_name, shuffles_cleaned, stored
from rentscope.llm.components import connected_components

BITS = 64
FIELD = 12              # bits of a packed variant that say which bits were flipped
BLOCK = 2048            # fingerprints whose variants a task holds at a time
BUCKET_VARIANTS = 1 << 21   # variants that meet in one group, about (16 MB)


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of a text: A-Z in lower case, words between ASCII white space.

    Every run of ``words`` words is hashed (XXH64, seed 42), repeats included; a bit is set if it
    is set in over half of the hashes. Fewer words make one run; none give fingerprint zero.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    run = min(words, len(found))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(found) - run + 1].tolist(), ends[run - 1:].tolist(),
                           strict=True)], np.uint64)
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16), None].view(np.uint8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(df: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Two columns for each row: the key and the fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, words) for t in batch.column(text).to_pylist()],
                              np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(prints)],
                                             names=[key, "print"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, print bigint")


def mixed(x: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64 bits that keeps XOR: mixed(a ^ b) = mixed(a) ^ mixed(b)."""
    x = x.astype(np.uint64)
    for left, right, again in ((13, 7, 17), (25, 12, 27), (23, 17, 26)):
        x = x ^ (x << np.uint64(left))
        x = x ^ (x >> np.uint64(right))
        x = x ^ (x << np.uint64(again))
    return x


def unmixed(x: np.ndarray) -> np.ndarray:
    """What ``mixed`` was given."""
    def undo(x: np.ndarray, by: int, shift: np.ufunc) -> np.ndarray:
        while by < BITS:
            x, by = x ^ shift(x, np.uint64(by)), 2 * by
        return x

    for left, right, again in ((23, 17, 26), (25, 12, 27), (13, 7, 17)):
        x = undo(x, again, np.left_shift)
        x = undo(x, right, np.right_shift)
        x = undo(x, left, np.left_shift)
    return x


def flips(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for r in range(radius + 1)
                     for bits in itertools.combinations(range(BITS), r)], np.uint64)


def link_fingerprints(prints: DataFrame, max_bits: int, passes: int = 8) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``max_bits`` (0, 2 or 4) apart.

    ``prints`` holds distinct fingerprints in column ``print``. Two of them are that close exactly
    if the balls of half the radius around them share a point. So each fingerprint emits all the
    variants in its ball, the shuffle brings equal variants together, and fingerprints that meet
    are linked to the smallest among them: they are all close to each other, so no pairs are
    written out. A pair shares several variants; only where the smaller one has flipped the lower
    half of the differing bits is it linked, and if a still smaller fingerprint is there too, both
    are linked to that, by the same rule. So each link comes once. Variants travel packed, as one integer of variant and flipped bits. They fill
    several times the input, so they go in ``passes`` parts, each cleaned up before the next.
    They are scrambled on the way (``mixed``), which spreads clusters evenly over the tasks.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    plain = flips(max_bits // 2)
    masks = mixed(plain)
    low = (masks << np.uint64(FIELD)) | np.arange(len(masks), dtype=np.uint64)
    bits = max(FIELD, int(prints.count() * len(masks) // BUCKET_VARIANTS).bit_length())
    part_bits = (passes - 1).bit_length()
    part_of_mask = masks >> np.uint64(BITS - part_bits)

    def variants(part: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nodes = mixed(batch.column(0).to_numpy().view(np.uint64))
                for i in range(0, len(nodes), BLOCK):
                    yield from blobs(nodes[i:i + BLOCK])

        def blobs(nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
            own = nodes >> np.uint64(BITS - part_bits)
            keys, buckets = [], []
            for p in np.unique(own):
                some, near = nodes[own == p][:, None], part_of_mask == (p ^ np.uint64(part))
                keys.append(((some << np.uint64(FIELD)) ^ low[near]).ravel())
                buckets.append(((some ^ masks[near]) >> np.uint64(BITS - bits)).ravel())
            bucket = np.concatenate(buckets)
            if not len(bucket):
                return
            bucket = (bucket - (np.uint64(part) << np.uint64(bits - part_bits))).astype(
                np.uint16 if bits - part_bits <= 16 else np.uint64)
            order = np.argsort(bucket, kind="stable")
            bucket, key = bucket[order], np.concatenate(keys)[order]
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            ends = np.r_[first[1:], len(bucket)] * 8
            packed = pa.Array.from_buffers(
                pa.large_binary(), len(first),
                [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(key)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[first].astype(np.int64)), packed.cast(pa.binary())],
                names=["bucket", "variants"])
        return run

    def meet(part: int):
        def run(group: pa.Table) -> pa.Table:
            keys = np.sort(np.concatenate([np.frombuffer(b.as_buffer(), np.uint64)
                                           for b in group.column("variants")]))
            same = np.r_[False, keys[1:] >> np.uint64(FIELD) == keys[:-1] >> np.uint64(FIELD)]
            member = same | np.r_[same[1:], False]
            run_id = np.cumsum(~same[member])
            keys, bucket = keys[member], group.column("bucket")[0].as_py()
            top = ((part << (bits - part_bits)) + bucket) >> (bits - FIELD)
            flipped = (keys & np.uint64((1 << FIELD) - 1)).astype(np.int64)
            node = (np.uint64(top << (BITS - FIELD)) | keys >> np.uint64(FIELD)) ^ masks[flipped]
            return forest(node, run_id, plain[flipped])
        return run

    def forest(node: np.ndarray, run_id: np.ndarray, flipped: np.ndarray) -> pa.Table:
        order = np.lexsort((node, run_id))
        node, run_id, flipped = node[order], run_id[order], flipped[order]
        first = np.flatnonzero(np.r_[True, run_id[1:] != run_id[:-1]][:len(run_id)])
        size = np.diff(np.r_[first, len(node)])
        head, low = np.repeat(node[first], size), np.repeat(flipped[first], size)
        ones = np.bitwise_count(low)
        once = (low < (flipped & (~flipped + np.uint64(1)))) & (
            ones == (ones + np.bitwise_count(flipped)) // 2)
        a, b = unmixed(head[once]), unmixed(node[once])
        close = np.bitwise_count(a ^ b) <= max_bits
        return pa.table({"a": a[close].view(np.int64), "b": b[close].view(np.int64)})

    found = None
    with shuffles_cleaned(prints.sparkSession):
        for part in range(1 << part_bits):
            links = stored(prints.select("print").mapInArrow(
                variants(part), "bucket bigint, variants binary")
                .groupBy("bucket").applyInArrow(meet(part), "a bigint, b bigint"), "links")
            found = links if found is None else found.union(links)
    return found


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """(key, fingerprint, component_id) for every row: groups of texts that link up.

    Fingerprints at most ``max_bits`` apart are linked, directly or through others;
    ``component_id`` is the group's smallest key. Texts without a word share fingerprint zero and
    are linked like any other. Equal rows give equal rows; a null key never names a group, unless
    it has no other. Other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(add_fingerprints(df, key, text, words), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min(key).alias("first")), "prints")
    roots = connected_components(link_fingerprints(prints, max_bits))
    linked = stored(prints.join(roots.withColumnRenamed("node", "print"), "print"), "linked")
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    groups = prints.join(named.select("print", "component_id"), "print", "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(groups, "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: four-word runs, four bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Ids may be null or repeat; a null one comes last. Of rows equal in id and text, the one whose
    other columns are smallest stays.
    """
    named = docs.withColumn("_row", row_name("doc_id", "text"))
    first = stored(near_duplicate_groups(named, "_row").where("_row = component_id")
                   .groupBy("_row").count().withColumnRenamed("count", "_equal"), "first-rows")
    found = named.join(first, "_row")
    equal = (found.where("_equal > 1").groupBy("_row")
             .agg(F.min(F.struct(*docs.columns)).alias("_least")).select("_least.*"))
    return found.where("_equal = 1").select(*docs.columns).unionByName(equal)
