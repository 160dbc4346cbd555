"""Token counts with a cache by digest: a text is encoded once, however often and whenever it appears.

Texts and tokenizer are named by digests. Stored counts are joined in, the distinct texts that have
none are encoded, and their counts are appended to the cache for the next corpus.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statefold.llm.common import stored

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
#: Remembered words per worker; when full, the memory starts over.
MOST_WORDS = 400_000


class TokenCounter:
    """Counts a text's tokens as the tokenizer's own library gives them.

    ``path`` names a ``.json`` file of the tokenizers library or a ``.model`` file of sentencepiece. Special
    strings inside a text are handled as the library does by default; none are added, and
    nothing is cut or padded.
    """

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        self.by_word = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            return
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self.encode = lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        self.by_word = drops_white_space(json.loads(Path(path).read_text()))

    def count(self, text: str) -> int:
        if not self.by_word:
            return self.encode([text])[0]
        words = text.split(" ")
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            if len(known) + len(new) > MOST_WORDS:
                known.clear()
                new = list(dict.fromkeys(words))
            known.update(zip(new, self.encode(new)))
        return sum(map(known.__getitem__, words))


def drops_white_space(tokenizer: dict) -> bool:
    """Whether white space only separates words for this tokenizer, so that a text's count is the sum
    of its words' counts: it keeps nothing but matches of a pattern none of which holds white space."""
    steps = tokenizer.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    parts = pattern.split("|")
    solid = all(p in (r"[\p{L}]+", r"[\p{N}]", r"[\p{N}]+", r"[^\s\p{L}\p{N}]+") or p.replace("'", "").isalpha() for p in parts)
    added = all(not t["normalized"] and not any(c.isspace() for c in t["content"]) for t in tokenizer.get("added_tokens", []))
    return first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert")) and solid and added and not tokenizer.get("post_processor")


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def tokenizer_version(path: str) -> str:
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def encode_missing(docs: DataFrame, tokenizer: str, cache: str) -> None:
    """Append the counts of all texts that the cache lacks for this tokenizer.

    Copies are reduced to one text within each task before texts are shuffled, so a text that fills a
    large part of the corpus burdens no task.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)  # the folder exists from now on
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version).select("digest")
    text = F.coalesce("text", F.lit(""))
    distinct = docs.select(digest(text).alias("digest"), text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    spark.sparkContext.addFile(tokenizer)
    name = Path(tokenizer).name

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles

        counter = TokenCounter(SparkFiles.get(name))
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column(0), pa.array(counts, pa.int64())], ["tokenizer", "digest", "n_tokens"]
            )

    distinct.join(known, "digest", "left_anti").mapInArrow(of_batches, CACHE_SCHEMA).write.mode("append").parquet(cache)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, folder: str, limit: int = 2048) -> DataFrame:
    """Per row doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizer file on the machine that submits the job, ``cache`` a folder that
    all executors share and that lasts, ``folder`` one for this run. A missing text counts as empty and has 0 tokens.
    """
    encode_missing(docs, tokenizer, cache)
    known = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer_version(tokenizer))
    # Two jobs that ran at the same time may both have stored a text. The counts are written before they
    # are joined, so that Spark can split the join at a text that has a large part of all rows.
    counts = stored(known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), folder, "counts")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), digest(text).alias("digest"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
