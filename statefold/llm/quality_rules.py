"""Quality rules with line labelling: a conditional random field marks each line content or junk.

The field is a linear chain over a text's lines. Each line scores as content by its features,
and neighbouring lines prefer to share a label. Viterbi decoding finds the best labelling of the
whole text; a document is kept when enough of its words stand in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.llm.text_measures import LINE_FEATURES, measure

VERDICT = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "base_failed:boolean,content_share:double,kept:boolean>"
)


@dataclass
class LineModel:
    """Weights of a line's features, a bias, and ``links[i, j]`` for label j following label i."""

    weights: np.ndarray
    bias: float
    links: np.ndarray


def decode(model: LineModel, lines: np.ndarray) -> np.ndarray:
    """The best labelling of a text's lines: 1 for content, 0 for junk; ties go to content."""
    scores = (lines @ model.weights + model.bias).tolist()
    (jj, jc), (cj, cc) = model.links.tolist()
    junk, content = 0.0, scores[0]
    came = []
    for score in scores[1:]:
        to_junk, to_content = content + cj >= junk + jj, content + cc >= junk + jc
        came.append((to_junk, to_content))
        junk, content = max(content + cj, junk + jj), score + max(content + cc, junk + jc)
    label = content >= junk
    labels = [label]
    for to_junk, to_content in reversed(came):
        label = to_content if label else to_junk
        labels.append(label)
    return np.array(labels[::-1], dtype=np.int8)


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, rounds: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent on the likelihood of each text's lines all having its label."""
    if not texts or labels.min() == labels.max():
        return LineModel(np.zeros(LINE_FEATURES), 1.0, np.zeros((2, 2)))  # nothing to tell apart: all content
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    x = np.concatenate([texts[i] for i in order])
    x = np.column_stack([x, np.ones(len(x))])
    offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    target = labels[order]
    y = np.repeat(target, lengths)
    # Both labels weigh the same, however rare one is.
    weight = np.where(target == 1, 0.5 / (target == 1).mean(), 0.5 / (target == 0).mean())
    row_weight = np.repeat(weight / lengths, lengths)
    active = [int((lengths > t).sum()) for t in range(lengths[0])]
    theta, links = np.zeros(x.shape[1]), np.zeros((2, 2))
    mean, square = np.zeros(len(theta) + 4), np.zeros(len(theta) + 4)
    for step in range(1, rounds + 1):
        score = x @ theta
        forward, backward = np.zeros((len(x), 2)), np.zeros((len(x), 2))
        forward[offsets, 1] = score[offsets]
        for t in range(1, len(active)):
            now = offsets[: active[t]] + t
            last = forward[now - 1]
            forward[now] = np.logaddexp(last[:, :1] + links[0], last[:, 1:] + links[1])
            forward[now, 1] += score[now]
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            now = offsets[: active[t]] + t
            ahead = backward[now].copy()
            ahead[:, 1] += score[now]
            backward[now - 1] = np.logaddexp(links[:, 0] + ahead[:, :1], links[:, 1] + ahead[:, 1:])
            whole = np.logaddexp(*(forward[now] + backward[now]).T)
            joint = np.exp(forward[now - 1][:, :, None] + links + ahead[:, None, :] - whole[:, None, None])
            share = (weight / lengths)[: active[t]]
            same = target[: active[t]]
            pairs += np.array([[share[same == 0].sum(), 0], [0, share[same == 1].sum()]]) - (joint * share[:, None, None]).sum(axis=0)
        both = forward + backward
        chance = np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1]))
        slope = np.concatenate([((y - chance) * row_weight) @ x, pairs.ravel()]) / len(texts)
        slope -= ridge * np.concatenate([theta, links.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        theta, links = theta + move[:-4], links + move[-4:].reshape(2, 2)
    return LineModel(theta[:-1], float(theta[-1]), links)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """doc_id, text and quality of up to ``most`` labelled documents, chosen by hashed id."""
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` ids and labels are broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id")


def fit_line_model(docs: DataFrame, labels: DataFrame, most: int = 3000, most_lines: int = 2000) -> LineModel:
    """Fit the field on the first ``most_lines`` lines of up to ``most`` documents labelled good (1) or bad (0)."""

    def of_batches(batches):
        for batch in batches:
            lines = [measure(t.as_py()).lines[:most_lines].ravel().tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(lines, pa.list_(pa.float64()))], ["doc_id", "quality", "lines"]
            )

    sample = labelled_sample(docs, labels, most).select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"), "text")
    rows = sample.mapInArrow(of_batches, "doc_id bigint, quality int, lines array<double>").toArrow().sort_by("doc_id")
    texts = [np.array(x.as_py()).reshape(-1, LINE_FEATURES) for x in rows["lines"]]
    return fit_chain(texts, np.array([int(q == 1) for q in rows["quality"].to_pylist()]))


def verdict(model: LineModel, least_words: int = 50, most_repeated: float = 0.5, least_content: float = 0.5):
    """A column function: text to a struct of counts, ``content_share`` and ``kept``.

    ``base_failed`` marks texts under ``least_words`` words or with over ``most_repeated`` of them in
    repeated three-word runs. The rest is kept if at least ``least_content`` of the words stand in
    content lines. A missing text counts as empty, so it fails.
    """

    def judge(text: str | None) -> tuple:
        m = measure(text)
        failed = m.n_words < least_words or m.n_repeat_words > most_repeated * m.n_words
        share = float(m.line_words[decode(model, m.lines) == 1].sum() / m.n_words) if m.n_words else 0.0
        return m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed, share, not failed and share >= least_content

    @F.arrow_udf(VERDICT)
    def of_texts(texts: pa.Array) -> pa.Array:
        found = list(zip(*(judge(t.as_py()) for t in texts))) or [[]] * 8
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(found, kinds)], names)

    return of_texts


def judge_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id and the verdict's fields for every row, repeated rows included."""
    return docs.select("doc_id", verdict(model)("text").alias("v")).select("doc_id", "v.*")


def keep_good_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The documents that the rules keep, with all their columns, whatever these are called."""
    return docs.where(verdict(model)("text")["kept"])
