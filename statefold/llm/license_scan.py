"""License detection by diagonal voting.

All word pairs of the corpus are hashed and joined to the word pairs of license notices. A hit at word
p of a text and word q of a notice votes for the diagonal p - q; a notice that stands in the text
gathers its votes on one diagonal, or on neighbouring ones where words were added or left out.
Neighbouring diagonals are merged into spans, which are verified against the notice's length
and the words that tell it from related ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.llm.common import own_text

#: Short phrases: every place counts where a phrase's words stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of public license notices, found even when slightly changed.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu library general public license as published by the free software foundation": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: The other paragraphs of these notices, each found on its own, as in a split or trimmed file.
NOTICES |= {
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no event shall the author be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software": "isc",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd",
    "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage": "bsd",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details": "gpl",
    "you should have received a copy of the gnu general public license along with this": "gpl",
    "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu lesser general public license for more details": "lgpl",
    "you should have received a copy of the gnu lesser general public license along with this": "lgpl",
    "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu library general public license for more details": "lgpl",
    "you should have received a copy of the gnu library general public license along with this": "lgpl",
    "is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose see the gnu affero general public license for more details": "agpl",
    "you should have received a copy of the gnu affero general public license along with this": "agpl",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "see the license for the specific language governing permissions and limitations under the license": "apache",
    "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means": "unlicense",
    "in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright interest in the software to the public domain": "unlicense",
    "we make this dedication for the benefit of the public at large and to the detriment of our heirs and successors we intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law": "unlicense",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "unlicense",
}
#: What the Creative Commons licenses add to "attribution", and the versions they name.
TERMS = {"": "", " sharealike": "-sa", " noncommercial": "-nc", " noderivatives": "-nd", " noncommercial sharealike": "-nc-sa", " noncommercial noderivatives": "-nc-nd"}
VERSIONS = ("international", "4 0 international", "3 0 unported", "2 5 generic", "2 0 generic")
NOTICES |= {f"this work is licensed under a creative commons attribution{t} {v} license": f"cc-by{label}" for t, label in TERMS.items() for v in VERSIONS}
#: Notices of different licenses that share this part of their word pairs are told apart by the others.
RELATED = 0.7
#: Words are letters a-z, digits and everything beyond ASCII; capital letters are taken as small ones.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The text's words in lower case. The two letters beyond ASCII whose small form is a letter a-z
    (the Kelvin sign and the dotted capital I) are first put out of the way."""
    apart = F.replace(F.replace(text, F.lit("K"), F.lit("ϰ")), F.lit("İ"), F.lit("ϰ"))
    return F.regexp_extract_all(F.lower(apart), F.lit(WORD), F.lit(0))


def telling_pairs() -> list[list[int]]:
    """Per phrase and notice the places of the word pairs that related notices of other licenses lack."""
    pairs = {text: list(zip(text.split(), text.split()[1:])) for text in NOTICES}
    telling = [[] for _ in PHRASES]
    for text, label in NOTICES.items():
        places = set()
        for other, other_label in NOTICES.items():
            lacking = {i for i, pair in enumerate(pairs[text]) if pair not in pairs[other]}
            if other_label != label and len(lacking) <= (1 - RELATED) * len(pairs[text]):
                places |= lacking
        telling.append(sorted(places))
    return telling


def notice_pairs(docs: DataFrame) -> DataFrame:
    """The word pairs of all phrases and notices: pair (hash), notice, at and pairs (how many it has)."""
    spark = docs.sparkSession
    rows = [(i, text.split()) for i, text in enumerate([*PHRASES, *NOTICES])]
    notices = spark.createDataFrame(rows, "notice int, words array<string>")
    return notices.select(
        "notice", (F.size("words") - 1).alias("pairs"),
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.xxhash64(F.element_at("words", i), F.element_at("words", i + 1)))).alias("at", "pair"),
    )


def scan_licenses(docs: DataFrame, similarity: float = 0.8, most_shift: int = 2) -> DataFrame:
    """Per row doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of the phrases, first_word and last_word are the smallest and largest
    word such a place starts at (from 0), or NULL. ``labels`` adds the notices found with at least
    ``similarity`` of their word pairs, on diagonals at most ``most_shift`` apart, and with all pairs that tell them
    from related notices, so one place in a text never counts for two related licenses. ``score`` is the share
    of the best phrase or notice that was found, 0 without any. Missing texts count as empty.
    """
    # Every text ends with a marker that joins too, so that texts without a license stay in the result.
    marker, end = -1, F.lit(0).cast("bigint")
    templates = notice_pairs(docs).select("pair", "notice", "at", "pairs").unionByName(
        docs.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("pair"), F.lit(marker).alias("notice"), F.lit(0).alias("at"), F.lit(1).alias("pairs"))
    )
    texts = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", words_of(own_text()).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)).otherwise(end))
    ended = F.when(F.size("words") > 0, pairs).otherwise(F.array(end))
    hits = (
        texts.select("row_no", "doc_id", F.size("words").alias("n_words"), F.posexplode(ended).alias("word", "pair"))
        # A few hundred rows, fixed by the notices above.
        .join(F.broadcast(templates), "pair")
        .select("row_no", "doc_id", "n_words", "notice", "at", "pairs", (F.col("word") - F.col("at")).alias("diagonal"))
        # One shuffle serves all that follows, as every step groups by row first.
        .repartition("row_no")
    )
    votes = hits.groupBy("row_no", "doc_id", "n_words", "notice", "diagonal").agg(F.collect_set("at").alias("ats"), F.first("pairs").alias("pairs"))
    by_notice = Window.partitionBy("row_no", "notice").orderBy("diagonal")
    phrase = F.col("notice") < len(PHRASES)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > F.when(phrase, 0).otherwise(most_shift), F.lit(True))
    merged = (
        votes.withColumn("_new", apart.cast("int")).withColumn("span", F.sum("_new").over(by_notice))
        .groupBy("row_no", "doc_id", "n_words", "notice", "span")
        .agg(F.array_distinct(F.flatten(F.collect_list("ats"))).alias("found"), F.first("pairs").alias("pairs"), F.min("diagonal").alias("start"))
        .withColumn("share", F.size("found") / F.col("pairs"))
    )
    names = F.array(*[F.lit(x) for x in [*PHRASES.values(), *NOTICES.values()]])
    label = F.when(F.col("notice") >= 0, F.element_at(names, F.greatest(F.col("notice") + 1, F.lit(1))))
    base = (F.col("notice") >= 0) & phrase & (F.col("share") >= 1)
    listed = lambda when: F.array_join(F.sort_array(F.collect_set(F.when(when, label))), ",")
    telling = F.array(*[F.array(*[F.lit(i) for i in places]).cast("array<int>") for places in telling_pairs()])
    told_apart = F.size(F.array_except(F.element_at(telling, F.greatest(F.col("notice") + 1, F.lit(1))), "found")) == 0
    sure = base | ((F.col("notice") >= len(PHRASES)) & (F.col("share") >= similarity) & told_apart)
    return merged.groupBy("row_no", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"), listed(base).alias("base_labels"), listed(sure).alias("labels"),
        F.coalesce(F.max(F.when(F.col("notice") >= 0, F.col("share"))), F.lit(0.0)).alias("score"),
    ).select("doc_id", F.col("n_words").cast("bigint"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
