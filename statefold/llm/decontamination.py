"""Benchmark decontamination with spaced seeds, which find passages even where words were replaced.

A seed is a mask over neighbouring words: it hashes the words at its set positions and ignores the
others. Both sides hash every position with every mask, equal hashes are joined, and the texts
are compared word by word along the alignment that a hit suggests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.common import stored

#: Set positions count, the others are ignored; every mask looks at five words.
MASKS = ("11111", "1101101", "10110011")
#: The bit map that tells documents which hashes the benchmark has: 2**MAP_BITS bits, always 8 MB.
MAP_BITS = 26
#: Odd factors that give each set position of a mask its own part in the hash.
FACTORS = np.arange(1, 2 * len(MASKS[0]), 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """The 64-bit hash of every word, A-Z taken as a-z; ``known`` remembers words between calls."""
    hashes = []
    for word in (text or "").encode("utf-8", "surrogatepass").lower().split():
        value = known.get(word)
        if value is None:
            value = known[word] = xxhash.xxh64_intdigest(word)
        hashes.append(value)
    if len(known) > 500_000:
        known.clear()
    return np.array(hashes, dtype=np.uint64)


def seed_hashes(words: np.ndarray, masks: Sequence[str] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of every mask at every position where it fits."""
    positions, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for number, mask in enumerate(masks, 1):
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, number, dtype=np.uint64)
            for factor, offset in zip(FACTORS, (i for i, c in enumerate(mask) if c == "1")):
                total += words[offset : offset + n] * factor
            total ^= total >> np.uint64(32)
            positions.append(np.arange(n))
            hashes.append(total * FACTORS[0])
    return np.concatenate(positions), np.concatenate(hashes)


def map_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each hash in the bit map."""
    mask = np.uint64((1 << MAP_BITS) - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(64 - MAP_BITS)) & mask).astype(np.int64)


def longest_stretch(equal: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and end of the longest stretch whose share of equal words is at least ``similarity``.

    Equal words earn what keeps the stretch's sum at 0 or more exactly at that share.
    """
    worth = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - similarity, -similarity))])
    # Per end the first start that is not worth more, give or take rounding.
    starts = np.searchsorted(-np.minimum.accumulate(worth), -worth - 1e-9)
    end = int(np.argmax(np.arange(len(worth)) - starts))
    return int(starts[end]), end


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """item_id, words (their hashes) and the positions and hashes of every item's seeds."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, int] = {}
            words = [word_hashes(t.as_py(), known) for t in batch.column(1)]
            seeds = [seed_hashes(w) for w in words]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([w.view(np.int64) for w in words], longs),
                    pa.array([p for p, _ in seeds], longs), pa.array([h.view(np.int64) for _, h in seeds], longs),
                ],
                ["item_id", "words", "at", "hashes"],
            )

    schema = "item_id bigint, words array<bigint>, at array<bigint>, hashes array<bigint>"
    return benchmark.select(F.col("item_id").cast("bigint"), "text").mapInArrow(of_batches, schema)


def bit_map(hashes: DataFrame) -> np.ndarray:
    """Which hashes occur, as packed bits: 8 MB however many there are."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << MAP_BITS, dtype=bool)
        for batch in batches:
            for places in map_places(batch.column(0).to_numpy().view(np.uint64)):
                bits[places] = True
        packed = np.packbits(bits).reshape(256, -1)
        used = np.flatnonzero(packed.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([packed[i].tobytes() for i in used], pa.binary())], ["part", "bits"])

    parts = hashes.select("hash").mapInArrow(of_batches, "part bigint, bits binary")
    merged = np.zeros((256, (1 << MAP_BITS) // 8 // 256), dtype=np.uint8)
    for row in parts.toLocalIterator():
        merged[row["part"]] |= np.frombuffer(row["bits"], dtype=np.uint8)
    return merged.ravel()


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, folder: str, similarity: float = 0.8, least_share: float = 0.5, least_words: int = 8, enough_equal: int = 13
) -> DataFrame:
    """The benchmark passages that documents hold: doc_id, item_id, doc_word and item_word (where the
    passage starts, from 0), n_words (its length) and n_equal (words that agree).

    A passage counts if at least ``similarity`` of its words agree and it covers ``least_share`` of
    the item and ``least_words`` words, or the whole of a shorter item. ``enough_equal`` words that agree are
    enough for an item of any length: unrelated texts hardly ever share that many in one place. Each document and
    item give their longest passage. Items under five words are too short to tell and match nothing; missing texts count as empty.
    """
    spark = docs.sparkSession
    items = stored(benchmark_seeds(benchmark), folder, "items")
    seeds = items.select("item_id", F.size("words").alias("item_size"), F.explode(F.arrays_zip("at", "hashes")).alias("s")).select(
        "item_id", "item_size", F.col("s.at").alias("item_at"), F.col("s.hashes").alias("hash")
    )
    seeds = stored(seeds, folder, "seeds")
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    known_bits = spark.sparkContext.broadcast(bit_map(seeds))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, known = known_bits.value, {}
        for batch in batches:
            found: list[list] = [[], [], [], [], [], []]
            for row_no, doc_id, text in zip(*(batch.column(i) for i in range(3))):
                words = word_hashes(text.as_py(), known)
                at, hashes = seed_hashes(words)
                for which in (0, 1):
                    places = map_places(hashes)[which]
                    hit = (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1
                    at, hashes = at[hit], hashes[hit]
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order]
                # Hits whose surroundings touch share one region of the text.
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * longest) + 1):
                    start = max(0, int(at[part[0]]) - longest)
                    region = words[start : int(at[part[-1]]) + longest + 1]
                    for column, value in zip(found, (row_no.as_py(), doc_id.as_py(), start, region.view(np.int64), at[part], hashes[part].view(np.int64))):
                        column.append(value)
            longs = pa.list_(pa.int64())
            kinds = [pa.int64()] * 3 + [longs] * 3
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(found, kinds)], ["row_no", "doc_id", "start", "region", "at", "hashes"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").cast("bigint"), "text")
    schema = "row_no bigint, doc_id bigint, start bigint, region array<bigint>, at array<bigint>, hashes array<bigint>"
    regions = stored(numbered.mapInArrow(of_batches, schema), folder, "regions")
    hits = regions.select("row_no", "start", F.explode(F.arrays_zip("at", "hashes")).alias("h")).select(
        "row_no", "start", F.col("h.at").alias("doc_at"), F.col("h.hashes").alias("hash")
    )
    aligned = hits.join(seeds, "hash").select("row_no", "start", "item_id", "item_size", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()

    @F.arrow_udf("struct<item_word:bigint,n_words:bigint,n_equal:bigint,covered:bigint>")
    def overlap(piece: pa.Array, words: pa.Array, first: pa.Array) -> pa.Array:
        out = []
        for p, w, f in zip(piece, words, first.to_pylist()):
            p = p.values.to_numpy()
            equal = w.values.to_numpy()[f : f + len(p)] == p
            a, b = longest_stretch(equal, similarity)
            # Differing words at the ends count towards the length, but the place is told without them.
            same = a + np.flatnonzero(equal[a:b])
            start, end = (int(same[0]), int(same[-1]) + 1) if len(same) else (a, a)
            out.append((f + start, end - start, len(same), b - a))
        columns = list(zip(*out)) or [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_word", "n_words", "n_equal", "covered"])

    # A region may be a whole long text, so each alignment takes along only the words beside its item.
    offset = F.col("shift") - F.col("start")
    first = F.greatest(-offset, F.lit(0))
    piece = F.slice("region", (F.greatest(offset, F.lit(0)) + 1).cast("int"), (F.col("item_size") - first).cast("int"))
    compared = (
        aligned.join(regions.select("row_no", "start", "doc_id", "region"), ["row_no", "start"])
        .select("row_no", "doc_id", "item_id", "item_size", "shift", first.alias("first"), piece.alias("piece"))
        .join(items.select("item_id", "words"), "item_id")
        .select("row_no", "doc_id", "item_id", "item_size", "shift", overlap("piece", "words", "first").alias("o"))
        .select("row_no", "doc_id", "item_id", "item_size", (F.col("shift") + F.col("o.item_word")).alias("doc_word"), "o.*")
    )
    enough = F.least(F.col("item_size"), F.greatest(F.lit(least_words), F.ceil(F.col("item_size") * least_share)))
    longest_first = F.max(F.struct("n_equal", "n_words", (-F.col("doc_word")).alias("d"), (-F.col("item_word")).alias("i"))).alias("best")
    best = compared.where((F.col("covered") >= enough) | (F.col("n_equal") >= enough_equal)).groupBy("row_no", "doc_id", "item_id").agg(longest_first)
    return best.select(
        "doc_id", "item_id", (-F.col("best.d")).alias("doc_word"), (-F.col("best.i")).alias("item_word"), "best.n_words", "best.n_equal"
    )
