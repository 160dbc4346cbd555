"""Spelling variants of words, found by rotations.

A word with an end mark (``word$``) has one rotation for every place it can start at (``rd$wo``). In the
rotation that starts behind a letter, that letter comes last. So words that differ in one letter have
rotations that are equal but for their last letter, and a word that lacks the letter has a rotation that
is equal to what stands before it. Sorted, all these rotations stand next to one another.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statefold.llm.common import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word and n of the words of letters A-Z and U+00C0 to U+00FF in all texts; A-Z count as a-z."""
    long_run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0).cast(pa.binary()):
                counts.update(long_run.findall((text.as_py() or b"").translate(LOWER).decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(of_batches, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word as start and last letter, and every whole rotation with no last letter.

    ``fresh`` is false where the letter repeats the one before it: without either, the word is the same.
    """
    marked = F.concat("word", F.lit("$"))
    length = F.length("word")

    def behind(place):
        start = F.concat(F.substring(marked, place + 1, length), F.substring(marked, F.lit(1), place - 1))
        letter, before = F.substring("word", place, F.lit(1)), F.substring("word", place - 1, F.lit(1))
        return F.struct(start.alias("start"), letter.alias("last"), ((place == 1) | (letter != before)).alias("fresh"))

    def whole(place):
        start = F.concat(F.substring(marked, place, length + 1), F.substring(marked, F.lit(1), place - 1))
        return F.struct(start.alias("start"), F.lit("").alias("last"), F.lit(True).alias("fresh"))

    rotated = F.concat(F.transform(F.sequence(F.lit(1), length), behind), F.transform(F.sequence(F.lit(1), length + 1), whole))
    return words.select("word", "n", F.inline(rotated))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: how many (n_near) and the most frequent of them (near.word, near.n).

    Rotations with the same start differ in their last letter, so a group has at most as many rows as
    the alphabet has letters, and one more.
    """
    group = Window.partitionBy("start")
    together = rotations(words).withColumn("group", F.collect_list(F.struct("word", "n", "last", "fresh")).over(group)).where(F.size("group") > 1)

    def near(other):
        replaced = (F.col("last") != "") & (other["last"] != "")
        return (other["word"] != F.col("word")) & (replaced | (F.col("fresh") & other["fresh"]))

    found = together.select("word", F.filter("group", near).alias("near")).where(F.size("near") > 0)
    first = F.array_min(F.transform("near", lambda other: F.struct((-other["n"]).alias("order"), other["word"].alias("word"))))
    per_group = found.select("word", F.size("near").alias("found"), first.alias("first"))
    best = per_group.groupBy("word").agg(F.sum("found").alias("n_near"), F.min("first").alias("first"))
    return best.select("word", "n_near", F.struct(F.col("first.word").alias("word"), (-F.col("first.order")).alias("n")).alias("near"))


def spelling_variants(words: DataFrame, folder: str, times: int = 10) -> DataFrame:
    """Per word its form, root, n, n_near and form_n.

    ``words`` has each word once, with its count n. Words are near when one inserted, deleted or replaced
    letter turns one into the other. A word's form is its most frequent near word (of equals the first
    in code-point order) if that one is at least ``times`` as frequent, else null. Its root is where
    following the forms ends, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), folder, "words")
    near = stored(near_words(words), folder, "near")
    form = F.when(F.col("near.n") >= times * F.col("n"), F.col("near"))
    formed = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"))
    formed = stored(formed, folder, "forms")
    # Every step leads to a word that is several times as frequent, and every round doubles the steps.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form.word").alias("root"))
    number = 0
    while True:
        roots = stored(roots, folder, f"roots-{number}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        number += 1
    return formed.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", F.col("n_near").cast("bigint").alias("n_near"), F.col("form.n").alias("form_n")
    )
