"""Near-duplicate documents by the similarity of their word shingles, found with MinHash.

One hash function deals a document's shingles to bins and keeps the smallest of each bin. An empty bin
borrows from another one, chosen by the bin alone, so that similar documents borrow alike. Bins are
joined into bands, and documents with an equal band fall into one bucket. A bucket with m documents
gives m candidate edges, from each of them to the bucket's smallest one, its hub. Two documents of a
bucket therefore share a hub, and the full shingle sets around each hub are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.common import stored
from statefold.llm.near_duplicates import components

BINS, BANDS = 128, 32
#: Sets around one hub are compared in blocks of about this many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 4_000_000
#: Up to so many pairs of numbers are sent to every executor, which spares a shuffle of all shingle sets.
MOST_BROADCAST = 4_000_000
#: The order in which each bin looks for a filled one to borrow from.
LENDERS = np.stack([np.random.default_rng(b).permutation(BINS) for b in range(BINS)])
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that close numbers end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, hashes: WordHashes, shingle_words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles. A-Z count as a-z. A text with fewer words than
    a shingle has one, all its words; a text without words has none."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    numbers = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    length = min(shingle_words, len(words))
    joined = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        joined = joined * FACTOR + numbers[i : len(words) - length + 1 + i]
    return np.unique(mixed(joined))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of a non-empty set. The set is sorted and the bin is a hash's highest bits, so a
    bin's smallest hash is the first one at or after the bin's start."""
    starts = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
    smallest = shingles[np.minimum(np.searchsorted(shingles, starts), len(shingles) - 1)]
    filled = (smallest >> np.uint64(57)) == np.arange(BINS, dtype=np.uint64)
    lender = LENDERS[np.arange(BINS), filled[LENDERS].argmax(axis=1)]
    signature = np.where(filled, smallest, smallest[lender]).reshape(BANDS, -1)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in signature.T:
        key = mixed(key * FACTOR + column)
    return key.view(np.int64)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row its doc_id, shingle set (count, digest, hashes) and band keys."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), hashes, shingle_words) for t in batch.column(1).cast(pa.binary())]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands", "shingles"])

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, shingles binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of_batches, schema)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that chains of similar sets lead to.

    Counts common shingles of all pairs at once, as the product of the sets' 0/1 table with itself;
    shingles of a single set are left out of the table.
    """
    sizes = np.array([len(s) for s in sets])
    values, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = often[column] > 1
    row, column = row[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), width), dtype=np.float32)
        table[row[low:high], column[low:high] - start] = 1
        common += table @ table.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    first = np.arange(len(sets))
    while True:
        nearer = np.where(similar, first[None, :], len(sets)).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def similar_around_hubs(stars: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links (a, b) between documents around the same hub that chains of similar ones join.

    ``stars`` has hub, node and n_shingles. Documents around a large hub are dealt to blocks, and every
    two blocks meet in a task of their own.
    """
    wanted = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    blocks = stored(stars.groupBy("hub").agg(wanted.cast("int").alias("blocks")), folder, "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meeting = stars.join(blocks, "hub").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other"))
    meeting = stored(meeting.select("node", group.alias("group")), folder, "meeting")
    if meeting.count() <= MOST_BROADCAST:
        meeting = F.broadcast(meeting)
    rows = sets.join(meeting, "node").select("group", "node", "shingles")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, held = None, [], []

        def links() -> pa.RecordBatch:
            first = linked_sets(held, percent) if len(held) > 1 else np.zeros(len(held), dtype=int)
            numbers = np.array(nodes, dtype=np.int64)
            child = np.flatnonzero(first != np.arange(len(held)))
            return pa.RecordBatch.from_arrays([pa.array(numbers[child]), pa.array(numbers[first[child]])], ["a", "b"])

        for batch in batches:
            for of, node, shingles in zip(*[column.to_pylist() for column in batch.columns]):
                if of != group and nodes:
                    yield links()
                    nodes, held = [], []
                group = of
                nodes.append(node)
                held.append(np.frombuffer(shingles, dtype=np.uint64))
        if nodes:
            yield links()

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(of_batches, "a bigint, b bigint").distinct()


def minhash_duplicates(docs: DataFrame, folder: str, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """Per row doc_id, n_shingles, component_id and kept.

    Documents are linked when their common shingles are at least ``percent`` of all their shingles;
    component_id is the smallest doc_id that links reach, the row's own included, and kept marks the
    rows that have it. Equal sets are one node, so a large group of copies costs no more than one text.
    Documents without words (or text) are linked with nothing. A missing id is a component's id only
    where it has no other, and such a row is kept only then. Two documents at 80% meet in no bucket
    once in 20 million times.
    """
    rows = stored(sketches(docs, shingle_words).withColumn("row", F.monotonically_increasing_id()), folder, "sketches")
    nodes = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.min_by("bands", "row").alias("bands")
    )
    nodes = stored(nodes, folder, "nodes")
    entries = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1").drop("members")
    stars = stored(entries.join(stored(hubs, folder, "hubs"), "bucket").select("hub", "node", "n_shingles").distinct(), folder, "stars")
    sets = rows.select(F.col("row").alias("node"), "shingles")

    roots = components(similar_around_hubs(stars, sets, percent, folder), folder)
    placed = stored(roots.join(nodes, "node").select("digest", "root", "first_id").unionByName(
        nodes.join(roots.select(F.col("root").alias("node")).distinct(), "node").select("digest", F.col("node").alias("root"), "first_id")
    ), folder, "placed")
    least = stored(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), folder, "least")
    linked = stored(placed.join(least, "root").select("digest", F.col("component_id").alias("linked_id")), folder, "linked")
    named = nodes.join(linked, "digest", "left").select("digest", F.coalesce("linked_id", "first_id").alias("component_id"))
    named = stored(named, folder, "named")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    out = rows.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").withColumn("component_id", component)
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
