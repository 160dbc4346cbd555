"""Shingle-based near duplicates, collocations and spelling variants against plain Python."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statefold.llm import minhash_duplicates, spelling_variants
from statefold.llm.common import new_folder

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t", "one", "One", "one two", "Größe 😀 ünï\x00 x"]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def frame(spark, texts, langs=("en",)):
    """Made-up documents; extra columns have the names that the operators use themselves."""
    rows = [(i, text, langs[i % len(langs)], "s") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs.withColumns({name: F.lit("clash") for name in ("row", "n", "word", "phrase", "shard", "digest", "component_id")})


def edited(rng, words, text, edits):
    text = text.split()
    for _ in range(edits):
        text[rng.randrange(len(text))] = rng.choice(words)
    return " ".join(text)


def closed_groups(nodes, links):
    """The smallest member of each node's group."""
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_similar_documents_match_comparing_all_pairs(spark, empty, monkeypatch):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for length in (6, 9, 40, 200):
        base = " ".join(rng.choices(words, k=length))
        texts += [base, base.upper()] + [edited(rng, words, base, rng.randint(0, length // 20 + 1)) for _ in range(40)]
    texts.append(" ".join(rng.choices(words, k=30000)))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = closed_groups(range(len(texts)), links)
    docs = frame(spark, texts)
    for block in (minhash_duplicates.BLOCK_DOCUMENTS, 16):
        monkeypatch.setattr(minhash_duplicates, "BLOCK_DOCUMENTS", block)
        rows = minhash_duplicates.minhash_duplicates(docs, new_folder(spark, "t")).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
            i: (len(sets[i]), expected[i], expected[i] == i) for i in range(len(texts))
        }
    assert minhash_duplicates.minhash_duplicates(empty, new_folder(spark, "t")).count() == 0
    repeated = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "c"), (None, None)], "doc_id BIGINT, text STRING")
    rows = minhash_duplicates.minhash_duplicates(repeated, new_folder(spark, "t")).collect()
    assert sorted((r["component_id"] or 0, r["kept"]) for r in rows) == [(0, True), (0, True), (3, False), (3, True), (3, True)]


def plain_collocations(texts, least, top):
    """The same phrases by counting everything at once."""
    words, counts, out = Counter(), {}, []
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(zip(*[w[i:] for i in range(size)]))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= c[p[i:j]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, cut = min((1000 * a * words[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_spelling_variants_match_comparing_all_words(spark, empty):
    rng = random.Random(13)
    counts = Counter()
    for base in ("aabbaab", "letters", "wörterbuch"):
        made = {base}
        for _ in range(60):
            word = list(rng.choice(sorted(made)))
            at = rng.randrange(len(word))
            word[at : at + 1] = rng.choice(["", "a", "b", "é", word[at] * 2])
            made.add("".join(word))
        counts.update({w: 2 * 10 ** rng.randint(0, 3) for w in made if len(w) >= 7})
    words = {w: n for w, n in counts.items()}

    def are_near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: [v for v in words if are_near(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 10 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    rows = spelling_variants.spelling_variants(spark.createDataFrame(list(words.items()), "word STRING, n BIGINT"), new_folder(spark, "t")).collect()
    expected = sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in rows) == expected
    assert len({form[w] for w in words}) > 3
    assert spelling_variants.spelling_variants(spelling_variants.count_words(empty), new_folder(spark, "t")).count() == 0


def test_words_are_runs_of_letters_in_whole_texts(spark):
    docs = frame(spark, ODD + ["Letters LETTERS1letters-lettérs short", "x" * 50000 + " letters", "lettérs Āletters"])
    assert {r["word"]: r["n"] for r in spelling_variants.count_words(docs).collect()} == {"letters": 5, "lettérs": 2}
