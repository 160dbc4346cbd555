"""Near-duplicate documents by SimHash fingerprints, linked through an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most d bits differ in at most d bytes, so at least 8 - d
of their 8 bytes are equal and in the same position. The index lists fingerprints by position and
value of such bytes. A single byte would list a 256th of the corpus, so an entry joins up to three
positions, chosen so that any pair with enough equal bytes meets in some entry. Pairs that meet
are kept when they share the guaranteed number of bytes, then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.common import stored

#: Fingerprints compared with one another at once; longer index entries are split into such blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half of the shingle hashes set it.

    A-Z count as a-z. Repeated shingles count each time. A text with fewer words than a shingle
    has one shingle, all its words; a text without words (or a missing one) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        spans = zip(starts[at : min(at + 65536, n)], ends[min(shingle_words, len(words)) - 1 + at :])
        hashes = np.array([digest(joined[a : b - 1], 42) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > n, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of_batches, "doc_id bigint, fingerprint bigint")


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any 8 - ``max_bits`` equal bytes contain at least one set."""
    equal = 8 - max_bits
    if not 0 <= max_bits <= 7:
        raise ValueError("fingerprints can be linked at 0 to 7 differing bits")
    if equal < 4:
        return list(combinations(range(8), equal))
    # Of any four positions, three lie in one group or two in a group and one in the next.
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    sets = [g for g in groups if len(g) == 3]
    for i, group in enumerate(groups):
        sets += [(*pair, other) for pair in combinations(group, 2) for other in groups[(i + 1) % 3]]
    return sets


def linked_within(prints: np.ndarray, keys: np.ndarray, halves: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the index entries connect, without listing all pairs of an entry.

    Rows are sorted by entry. Row i is compared with row i + 1, i + 2 ... of its entry; a pair
    that passes links the two rows' clusters, and each row ends with one link to its cluster's
    first row. Of an entry split in two blocks only pairs across the blocks are compared.
    """
    n = len(prints)
    root = np.arange(n)
    split = halves.any()
    left = np.arange(n)
    step = 1
    while True:
        left = left[left + step < n]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            break
        a, b = left, left + step
        if split:
            across = halves[a] != halves[b]
            across |= (halves[a] == 0) & (halves[b] == 0)
            a, b = a[across], b[across]
        a, b = a[root[a] != root[b]], b[root[a] != root[b]]
        differing = prints[a] ^ prints[b]
        equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        close = (equal_bytes >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
        a, b = a[close], b[close]
        while len(a):
            # Hang the later cluster under the earlier one, then shorten all paths to their ends.
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        step += 1
    child = np.flatnonzero(root != np.arange(n))
    return prints[child], prints[root[child]]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints; chains of them join exactly those fingerprints
    that chains of pairs within ``max_bits`` join."""
    prints = F.col("fingerprint")
    entries = []
    for number, positions in enumerate(index_positions(max_bits)):
        key = F.lit(number).cast("bigint")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned(prints, 8 * p).bitwiseAND(F.lit(255)))
        entries.append(key)
    listed = distinct.select("fingerprint", F.explode(F.array(*entries)).alias("entry"))
    # Long entries are split into blocks, and every two blocks meet in a task of their own.
    blocks = listed.groupBy("entry").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meeting = (
        listed.join(blocks, "entry").withColumn("_own", own).withColumn("_other", other)
        .select(
            "fingerprint", "entry", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
            F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2).alias("half"),
        )
    )
    group = F.xxhash64("entry", "low", "high").alias("entry")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = linked_within(rows[0].view(np.uint64), rows[1], rows[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.array([batch.column(i).to_numpy() for i in range(3)], dtype=np.int64)
            if not rows.shape[1]:
                continue
            held.append(rows)
            if rows[1, 0] == rows[1, -1] and (len(held) == 1 or held[0][1, -1] == rows[1, 0]):
                continue  # the entry may go on in the next batch
            rows = np.concatenate(held, axis=1)
            done = np.searchsorted(rows[1], rows[1, -1])
            held = [rows[:, done:]]
            yield links(np.ascontiguousarray(rows[:, :done]))
        if held:
            yield links(np.ascontiguousarray(np.concatenate(held, axis=1)))

    spread = meeting.select("fingerprint", group, F.col("half").cast("bigint"))
    return spread.repartition("entry").sortWithinPartitions("entry").mapInArrow(of_batches, "a bigint, b bigint").distinct()


def components(links: DataFrame, folder: str, most_rounds: int = 50) -> DataFrame:
    """(node, root) of every node that a link touches; nodes share a root if chains of links join them.

    Rounds alternate two steps: each node hands its larger neighbours its smallest one, then its
    smaller neighbours. Every round is written as a table; the links become stars around the
    smallest node of each component in a number of rounds that grows with the logarithm of the
    longest chain. Each node's smallest neighbour is written first, so that the join with it can be
    split at nodes that have a large part of all links.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges, folder, "links-0")
    before = None
    for number in range(1, most_rounds + 1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), folder, f"least-{number}")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct(), folder, f"links-{number}")
        state = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {most_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row doc_id, fingerprint (16 hex digits) and component_id.

    Fingerprints within ``max_bits`` bits are linked, and component_id is the smallest doc_id that
    links reach, the row's own included. Equal fingerprints are one node, so a large group of
    copies costs no more than one text. Missing and empty texts share fingerprint 0 and are linked
    like any others. Missing ids are never a component's id, unless it has no other.
    """
    prints = stored(fingerprints(docs, shingle_words), folder, "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), folder, "nodes")
    roots = components(fingerprint_links(nodes, max_bits), folder)
    placed = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(first, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
