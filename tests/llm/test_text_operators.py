"""The text operators on small made-up documents, against plain Python and on odd rows."""

import hashlib
import os
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statefold.llm import decontamination, license_scan, mixing, near_duplicates, page_text, quality_model, quality_rules
from statefold.llm import secret_scan, sharding, token_counts
from statefold.llm.common import new_folder, stored
from statefold.llm.text_measures import LINE_FEATURES, measure

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
WORDS = [f"w{i}" for i in range(400)]
RANDOM = random.Random(5)


def passage(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


COPIED = passage(120)
#: Made up for the tests: plain texts, copies, missing and empty texts, ties, repeated rows, one long text.
ROWS = (
    [(i, passage(60 + i), "en", f"s{i % 3}", 1) for i in range(20)]
    + [(20 + i, COPIED, "en", None, None) for i in range(5)]
    + [(30, None, None, None, None), (31, "", "en", "s0", 0), (32, " \n\t", "en", "s1", 3), (None, passage(70), None, "s2", 5), (33, passage(30000), "en", "s1", 9)]
    + [(34, "Größe 😀 ünï", "de", "s2", 11)] * 2
)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS).withColumn("size", F.lit("clash")).withColumn("shard", F.lit("clash"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_reaches_its_targets(spark, docs, empty):
    mix = mixing.mix_sources(docs, new_folder(spark, "t"), block_words=500)
    rows = mixing.words_taken(mix).collect()
    assert len(rows) == len(ROWS)
    assert sorted(r["size"] for r in rows) == sorted(len(words(r[1])) for r in ROWS)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (size, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 0.02 * target + 2 and target <= 2 * size
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(s for s, _ in by_source))
    again = mixing.repeat_documents(docs, mix, new_folder(spark, "t"))
    assert again.columns == docs.columns and again.count() == sum(r["copies"] for r in rows)
    assert mixing.words_taken(mixing.mix_sources(empty, new_folder(spark, "t"))).count() == 0


def test_the_schedule_decides_the_mix(spark, docs, monkeypatch):
    """Any run of slots holds each source near its weight; with points that don't spread, the mix is another, worse one."""

    def missed_words():
        rows = mixing.words_taken(mixing.mix_sources(docs, new_folder(spark, "t"))).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
        return max(abs(r["taken"] - r["target"]) / r["target"] for r in rows.collect())

    good = missed_words()
    sources = spark.createDataFrame([(0, 3000.0), (1, 1000.0), (2, 2000.0)], "source_no INT, target DOUBLE")
    slots = [r["source_no"] for r in mixing.slot_schedule(sources, 1).orderBy("slot").collect()]
    for start in range(0, 5900, 37):
        run = slots[start : start + 60]
        assert all(abs(run.count(source) - share) <= 4 for source, share in ((0, 30), (1, 10), (2, 20)))
    monkeypatch.setattr(mixing, "GOLDEN", 0.5)
    assert good < 0.02 < 0.2 < missed_words()


def test_shards_move_only_into_the_new_one(spark, docs, empty):
    rows = sharding.shard_documents(docs, 4, new_folder(spark, "t")).collect()
    assert len(rows) == len(ROWS)
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    expected = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, *_ in ROWS)
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == expected
    many = sharding.assign_shards(spark.range(20000).withColumnRenamed("id", "doc_id"), [1, 2, 0, 1]).groupBy("shard").count().collect()
    assert {r["shard"]: pytest.approx(r["count"] / 20000, abs=0.02) for r in many} == {0: 0.25, 1: 0.5, 3: 0.25}
    assert sharding.shard_documents(empty, 4, new_folder(spark, "t")).count() == 0


def test_near_duplicate_groups_match_comparing_all_pairs(spark, docs, empty):
    # Fingerprints in chains and in one dense cluster, so that an index entry holds many of them.
    base = RANDOM.getrandbits(64)
    made = {base ^ (1 << RANDOM.randrange(64)) ^ (1 << RANDOM.randrange(64)) for _ in range(300)}
    made |= {RANDOM.getrandbits(64) for _ in range(300)}
    at = RANDOM.getrandbits(64)
    for _ in range(12):
        for bit in RANDOM.sample(range(64), 4):
            at ^= 1 << bit
        made.add(at)
    prints = sorted(made)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint BIGINT"), 4)
    roots = {r["node"]: r["root"] for r in near_duplicates.components(links, new_folder(spark, "t")).collect()}
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = [roots.get(s, s) for s in signed]
    assert len(set(zip(group, found))) == len(set(group)) == len(set(found))

    rows = near_duplicates.near_duplicates(docs, new_folder(spark, "t")).collect()
    assert len(rows) == len(ROWS)
    assert {r["component_id"] for r in rows if r["doc_id"] in range(20, 25)} == {20}
    assert {r["fingerprint"] for r in rows if r["doc_id"] in (30, 31, 32)} == {"0" * 16}
    assert near_duplicates.near_duplicates(empty, new_folder(spark, "t")).count() == 0


def test_every_pair_of_close_fingerprints_shares_an_index_entry():
    from itertools import combinations

    for bits in range(8):
        sets = near_duplicates.index_positions(bits)
        assert all(any(set(s) <= set(equal) for s in sets) for equal in combinations(range(8), 8 - bits))


def test_blocks_of_a_long_entry_give_the_same_links(spark, monkeypatch):
    base = 1 << 40
    prints = [(base ^ (i << 3),) for i in range(64)]
    frame = spark.createDataFrame(prints, "fingerprint BIGINT")
    whole = near_duplicates.components(near_duplicates.fingerprint_links(frame, 4), new_folder(spark, "t")).count()
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    assert near_duplicates.components(near_duplicates.fingerprint_links(frame, 4), new_folder(spark, "t")).count() == whole == 63


def test_benchmark_passages_survive_replaced_words(spark, docs, empty):
    item = passage(40).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    made = [(1, f"{passage(50)} {' '.join(item).upper()} {passage(50)}"), (2, f"{passage(5)} {' '.join(changed)}"), (3, passage(500)), (4, " ".join(item[:12])), (5, None)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id BIGINT, text STRING")
    texts = spark.createDataFrame(made, "doc_id BIGINT, text STRING")
    rows = decontamination.benchmark_passages(texts, benchmark, new_folder(spark, "t")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(1, 7), (2, 7)}
    assert {r["doc_word"] for r in rows if r["doc_id"] == 1} == {50}
    assert decontamination.benchmark_passages(empty, benchmark, new_folder(spark, "t")).count() == 0
    assert decontamination.benchmark_passages(docs, benchmark.limit(0), new_folder(spark, "t")).count() == 0


def test_longest_stretch_matches_trying_all():
    rng = random.Random(3)
    for _ in range(300):
        equal = np.array([rng.random() < 0.75 for _ in range(rng.randint(1, 30))])
        longest = max(b - a for b in range(len(equal) + 1) for a in range(b + 1) if 5 * equal[a:b].sum() >= 4 * (b - a))
        a, b = decontamination.longest_stretch(equal, 0.8)
        assert b - a == longest and 5 * equal[a:b].sum() >= 4 * longest


def test_benchmark_items_are_found_with_a_fifth_of_their_words_replaced(spark):
    item = passage(40).split()
    in_a_row = [*item[:18], *["other"] * 5, *item[23:]]
    every_fifth = [w if i % 5 < 4 else "other" for i, w in enumerate(item)]
    texts = spark.createDataFrame([(1, " ".join(in_a_row)), (2, " ".join(every_fifth))], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id BIGINT, text STRING")
    rows = decontamination.benchmark_passages(texts, benchmark, new_folder(spark, "t")).collect()
    assert {(r["doc_id"], r["doc_word"], r["n_equal"]) for r in rows} == {(1, 0, 35), (2, 0, 32)}


def test_parts_of_long_benchmark_items_are_found(spark):
    items = [passage(59).split(), passage(200).split()]
    made = [
        (1, f"{passage(50)} {' '.join(items[0][10:39])} {passage(50)}"), (2, f"{passage(50)} {' '.join(items[1][60:150])}"),
        (3, f"{passage(50)} {' '.join(items[1][60:68])} {passage(50)}"), (4, passage(2000)),
    ]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id BIGINT, text STRING")
    rows = decontamination.benchmark_passages(spark.createDataFrame(made, "doc_id BIGINT, text STRING"), benchmark, new_folder(spark, "t")).collect()
    assert {(r["doc_id"], r["item_id"], r["doc_word"], r["item_word"], r["n_equal"]) for r in rows} == {(1, 0, 50, 10, 29), (2, 1, 50, 60, 90)}


def test_secrets_match_plain_python(spark, empty):
    # Credentials made up for the test.
    shared, own = "password=abcdef123", "Zq8" + "xK3" * 8
    made = [(i, f"é {shared} x", f"o{i}") for i in range(4)] + [
        (4, f'API_key: "{own}" AKIA{"Q7" * 9} {"0a" * 14}', "o1"), (5, f"text {own} end", "o1"), (6, None, None), (7, "secret=token: abcdefgh", "o2"), (7, "", "o2"),
    ]
    rows = secret_scan.scan_secrets(spark.createDataFrame(made, "doc_id BIGINT, text STRING, source STRING"), new_folder(spark, "t")).collect()
    assert len(rows) == len(made)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[0]["spans"] == "assign:2:20" and by_id[0]["n_example"] == 1
    assert by_id[0]["base_sha256"] == hashlib.sha256(b"assign:2:20").hexdigest()
    assert (by_id[4]["n_assign"], by_id[4]["n_access"], by_id[4]["n_hex"], by_id[4]["n_live"]) == (1, 1, 1, 3)
    assert by_id[5]["spans"] == f"opaque:5:{5 + len(own)}" and by_id[5]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert by_id[7]["n_assign"] == 0 and by_id[6]["spans"] == ""
    assert secret_scan.scan_secrets(empty, new_folder(spark, "t")).count() == 0


def test_secrets_in_many_repositories_of_one_owner_are_examples(spark):
    # Credentials made up for the test.
    made = [(i, "token=copied123", "o") for i in range(5)] + [(i, "token=rare4567", "o") for i in range(5, 9)]
    docs = spark.createDataFrame(made, "doc_id BIGINT, text STRING, source STRING")
    rows = secret_scan.scan_secrets(docs, new_folder(spark, "t"), copied_repositories=5).collect()
    assert {r["doc_id"]: (r["n_live"], r["n_example"]) for r in rows} == {i: (int(i > 4), int(i < 5)) for i in range(9)}
    assert all(r["spans"] for r in rows)


def test_a_text_may_hold_many_secrets(spark):
    # Credentials made up for the test.
    text = "".join(f"token=value{i:05d};" for i in range(20000))
    row = secret_scan.scan_secrets(spark.createDataFrame([(1, text, "o")], "doc_id BIGINT, text STRING, source STRING"), new_folder(spark, "t")).first()
    assert row["spans"] == ",".join(f"assign:{17 * i}:{17 * i + 16}" for i in range(20000))


def test_licenses_are_found_at_their_words(spark, empty):
    notice = next(n for n, label in license_scan.NOTICES.items() if label == "isc").split()
    made = [(1, "The MIT License, mit license and CC-BY"), (2, f"a {' '.join(notice[:8])} really {' '.join(notice[8:])}"), (3, None), (4, "MİT LİCENSE mit-license"), (5, "x")]
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(made, "doc_id BIGINT, text STRING")).collect()}
    assert (rows[1]["n_words"], rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"], rows[1]["base_labels"]) == (8, 3, 1, 6, "cc-by,mit")
    assert rows[2]["labels"] == "isc" and rows[2]["base_labels"] == "" and 0.8 <= rows[2]["score"] < 1
    assert (rows[3]["n_words"], rows[3]["n_base"], rows[3]["first_word"], rows[3]["score"]) == (0, 0, None, 0.0)
    assert (rows[4]["n_base"], rows[4]["first_word"]) == (1, 2) and rows[5]["n_words"] == 1
    assert license_scan.scan_licenses(empty).count() == 0


def test_related_licenses_are_told_apart(spark):
    gnu = "This is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    cc = "This work is licensed under a Creative Commons Attribution{} License."
    made = {
        gnu.format(""): "gpl", gnu.format("Lesser "): "lgpl", gnu.format("Library "): "lgpl", gnu.format("Affero "): "agpl",
        cc.format(" 4.0 International"): "cc-by", cc.format("-ShareAlike 4.0 International"): "cc-by-sa", cc.format("-NonCommercial 3.0 Unported"): "cc-by-nc",
        cc.format("-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa", f"{gnu.format('')} {gnu.format('Lesser ')}": "gpl,lgpl",
    }
    texts = spark.createDataFrame(list(enumerate(made)), "doc_id BIGINT, text STRING")
    assert {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(texts).collect()} == dict(enumerate(made.values()))


def test_licenses_are_found_by_any_paragraph(spark):
    made = {
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.": "mit",
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
        "and/or other materials provided with the distribution.": "bsd",
        "THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.": "bsd",
        "You should have received a copy of the GNU Lesser General Public License along with this library.": "lgpl",
    }
    texts = spark.createDataFrame(list(enumerate(made)), "doc_id BIGINT, text STRING")
    assert {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(texts).collect()} == dict(enumerate(made.values()))
    for (text, label), telling in zip(license_scan.NOTICES.items(), license_scan.telling_pairs()[len(license_scan.PHRASES) :]):
        pairs = set(zip(text.split(), text.split()[1:]))
        for other, other_label in license_scan.NOTICES.items():
            assert other_label == label or telling or len(pairs & set(zip(other.split(), other.split()[1:]))) < 0.8 * len(pairs)


def test_counts_of_a_text_match_plain_python():
    for text in ["a b c a b c\n\na b c\nx", "Ä# 1\n \nÄ# 1\n", "", None, "one", "a a a a a", passage(300) + " w1 w2 w3 w1 w2 w3"]:
        m, ws = measure(text), words(text)
        runs = [tuple(ws[i : i + 3]) for i in range(len(ws) - 2)]
        again = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(ws), sum(map(len, ws)), len(again))
        assert (m.n_dup_lines, m.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert m.lines.shape == ((text or "").count("\n") + 1, LINE_FEATURES)


def test_best_labelling_matches_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(30):
        model = quality_rules.LineModel(rng.normal(size=LINE_FEATURES), rng.normal(), rng.normal(size=(2, 2)))
        lines = rng.normal(size=(6, LINE_FEATURES))
        score = lines @ model.weights + model.bias

        def worth(labels):
            return sum(s for s, y in zip(score, labels) if y) + sum(model.links[a, b] for a, b in zip(labels, labels[1:]))

        best = max(([(n >> i) & 1 for i in range(6)] for n in range(64)), key=worth)
        assert quality_rules.decode(model, lines).tolist() == best


def test_quality_operators_on_labelled_documents(spark, data_dir, docs, empty):
    sf = os.path.join(data_dir, "sf0.01")
    texts, labels = spark.read.parquet(f"{sf}/documents.parquet"), spark.read.parquet(f"{sf}/labels.parquet")
    trees = quality_model.fit_quality_model(texts, labels.where(~quality_model.held_out()))
    scored = quality_model.score_documents(texts, trees).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in scored) >= 0.95 * len(scored) > 50
    model = quality_rules.fit_line_model(texts, labels)
    judged = quality_rules.judge_documents(texts, model).join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in judged) >= 0.95 * len(judged)
    assert quality_model.score_documents(docs, trees).where("score BETWEEN 0 AND 1").count() == len(ROWS)
    assert quality_rules.judge_documents(docs, model).where("kept IS NOT NULL").count() == len(ROWS)
    for nothing in (quality_model.fit_quality_model(empty, labels), quality_model.fit_quality_model(texts, labels.limit(0))):
        assert quality_model.score_documents(docs, nothing).count() == len(ROWS)
    assert quality_rules.fit_line_model(texts, labels.limit(0)).bias > 0


def test_minimum_cut_costs_no_more_than_any_labelling():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        ties = [(i, j, rng.uniform(0, 1.5)) for j in range(n) for i in range(j) if rng.random() < 0.5]

        def cost(labels):
            wrong = sum(abs(s) for s, keep in zip(scores, labels) if (s > 0) != keep)
            return wrong + sum(w for a, b, w in ties if labels[a] != labels[b])

        least = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))
        assert cost(page_text.minimum_cut(scores, ties)) == pytest.approx(least, abs=1e-6)


def test_page_text_leaves_boilerplate_out(spark):
    html = (
        "<html><head><title>T</title><style>p{}</style><script>var t='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>A &amp; B</h1><p>First  <b>bold\n</b>text.<p>Second&nbsp;one.<br><div class='ad'>Buy!</div><section id=comments><p>Nice, I say.</p></section></article>"
        "<aside>More</aside><footer>&copy; me"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p>Just <i>text")], "page_id BIGINT, url STRING, html STRING")
    rows = {r["page_id"]: r for r in page_text.extract_pages(pages, page_text.fit_block_weights(pages)).collect()}
    assert rows[1]["text"] == "A & B\nFirst bold text.\nSecond one." and rows[1]["n_chars"] == len(rows[1]["text"])
    assert rows[2]["text"] == rows[3]["text"] == "" and len(rows) == 4
    assert page_text.extract_pages(pages.limit(0), np.zeros(page_text.FEATURES)).count() == 0


def test_page_text_weighs_marks_against_the_text(spark):
    long = "This is a sentence, as articles have them, with a good many words and an end."
    links = "<ul>" + "<li><a href=/>Home</a>" * 4 + "</ul>"
    plain = f"<nav>{links}</nav><article><h1>Headline</h1>" + f"<p>{long}</p>" * 3 + "</article><footer>&copy; me</footer>"
    weights = page_text.fit_block_weights(spark.createDataFrame([(i, plain) for i in range(3)], "page_id BIGINT, html STRING"))
    article = f"<article><header class='entry-header'><h1>Headline</h1></header><p>{long}</p><p>{long}</p></article>"
    text = f"Headline\n{long}\n{long}"
    for page in (f"<body class='has-sidebar'>{article}</body>", f"<form>{article}</form>", f"<div class='page-with-sidebar'><nav>{links}</nav>{article}</div>"):
        assert page_text.main_text(page, weights) == text, page
    # Nothing marks the article here, or only an element around the whole page does.
    unmarked = f"<div>{links}</div><div><p>{long}</p><p>{long}</p><p>Short one</p><p>{long}</p></div><div>{links}</div>"
    for page in (unmarked, f"<form>{unmarked}</form>", f"<body class='has-sidebar'>{unmarked}</body>"):
        assert page_text.main_text(page, weights) == f"{long}\n{long}\nShort one\n{long}", page
    # A clear text outweighs a mark.
    assert page_text.main_text(f"<article><p>{long}</p><div class='notice'><p>{long}</p></div><p>{long}</p></article>", weights).count(long) == 3


def test_articles_beside_the_article_are_left_out():
    # Pages made up for the test. With these weights the classifier leans to content.
    weights = np.array([1.0] + [0.0] * (page_text.FEATURES - 1))
    story = " ".join(["The council met on Monday and agreed on the plan."] * 6)
    other = " ".join(["Another text, which does not belong to the story."] * 3)
    main = f"<article><p>{story}</p></article>"
    for beside in (
        f"<aside class='related'><article><p>{other}</p></article></aside>", f"<section id='comments'><article><p>{other * 9}</p></article></section>",
        f"<div class='related-stories'><main><p>{other}</p></main></div>", f"<article class='comment'><p>{other}</p></article>",
    ):
        assert page_text.main_text(main + beside, weights) == story, beside
        assert page_text.main_text(f"<form>{main}{beside if 'comments' not in beside else ''}</form>", weights) == story, beside
    filed = f"<article class='post category-social tag-share'><p>{story}</p></article>"
    assert page_text.main_text(f"{filed}<article><p>Short.</p></article>", weights) == f"{story}\nShort."


def test_broken_pages_take_no_longer_than_others():
    # Broken markup made up for the test: each piece, repeated, takes hours if the page is read more than a few times.
    weights = np.zeros(page_text.FEATURES)
    for piece in ("<a ", "<!--", "<![ ", "<![if x]", "<? ", "</a ", "<script", "&", "<div>a b", "<b>a b", "<div>a</section></section>", "<a '"):
        assert len(page_text.main_text(f"<p>First.</p>{piece * 30000}", weights)) >= len("First.")
    assert page_text.main_text("<p>1 < 2<![endif]--><!-- no > --> and <!-->more</p><script>'<!--'</script><p>End <a hre", weights) == "1 < 2 and more\nEnd"


def test_token_counts_equal_the_librarys(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    folder = new_folder(spark, "t")
    made = docs.unionByName(spark.createDataFrame([(90, "it's<|endoftext|> É\x85x İ"), (91, "it's")], "doc_id BIGINT, text STRING"), allowMissingColumns=True)
    rows = token_counts.count_tokens(made, path, f"{folder}/cache", f"{folder}/1").join(made, "doc_id").distinct().collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False)), r["doc_id"]
    before = spark.read.parquet(f"{folder}/cache").count()
    assert token_counts.count_tokens(made, path, f"{folder}/cache", f"{folder}/2").count() == len(ROWS) + 2
    assert spark.read.parquet(f"{folder}/cache").count() == before == made.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert token_counts.count_tokens(empty, path, f"{folder}/cache", f"{folder}/3").count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, empty):
    folder = new_folder(spark, "t")
    good = spark.createDataFrame([(i, 1) for i in range(10)] + [(31, 0)], "doc_id BIGINT, quality INT")
    stored(good, folder, "labels.parquet")
    stored(spark.createDataFrame([(1, ROWS[3][1])], "item_id BIGINT, text STRING"), folder, "benchmark.parquet")
    # Rows made up for the test: two share an id and one of them holds the benchmark item. Extra columns have helpers' names.
    twice = spark.createDataFrame([(50, f"{ROWS[3][1]} {passage(60)}", "en", "s1", 1), (50, passage(80), "en", "s1", 1)], DOCUMENTS)
    names = ["_source", "_last", "_copies", "_document_key", "key", "doc", "id", "copies", "last", "row"]
    docs = docs.unionByName(twice, allowMissingColumns=True).withColumns({name: F.lit(f"own {name}") for name in names})
    for start in (docs, empty):
        kept = start
        for name, stage in corpus_pipeline.STAGES:
            columns = kept.columns
            kept = stored(stage(spark, kept, folder), folder, f"{uuid.uuid4().hex}")
            assert name == "sharding" or kept.columns == columns
            if start is docs and name == "near duplicates":
                ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
                assert ids.count(20) == 1 and not set(ids) & {21, 22, 23, 24} and None in ids
            if start is docs and name == "decontamination":
                assert kept.where("doc_id = 3").count() == 0 and kept.where("doc_id IS NULL").count() == 1
                assert [r["text"] for r in kept.where("doc_id = 50").collect()] == [twice.collect()[1]["text"]]
        assert (kept.count() > 0) == (start is docs)
        if start is docs:
            assert [tuple(r) for r in kept.select(*names).distinct().collect()] == [tuple(f"own {name}" for name in names)]
