"""Secret scanning with corpus-wide ownership: who else has this credential?

Every candidate is counted over the whole corpus by distinct repositories and owners. A value that many
owners hold is an example that was copied around; one that stays with its owner looks live.
Values with the shape of a credential but no telling name are only reported when they look live.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statefold.llm.common import own_text, stored


@dataclass(frozen=True)
class Kind:
    """A pattern for Java's regular expressions, the group that holds the secret itself and the
    fewest characters it has. ``anonymous`` kinds are reported only if they look live."""

    name: str
    pattern: str
    group: int
    least: int
    anonymous: bool = False


#: In the order in which spans at the same place are listed.
KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of at least 24 digits is the same match as a run of any length that is checked afterwards.
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
    # Capital and small letters and digits, all three, in one run of at least 24 characters.
    Kind("opaque", r"(?<![A-Za-z0-9_-])(?=[a-zA-Z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}", 0, 24, True),
)


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Each match with the text since the match before, which together give its place.

    The three lists are zipped, so a text is read a fixed number of times however many matches it has.
    """
    pattern = F.lit(kind.pattern)
    listed = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("secret"),
        F.split(text, kind.pattern, -1).alias("before"),
    )
    # The text after the last match comes with no match of its own.
    matches = F.transform(
        F.slice(listed, 1, F.size(listed) - 1),
        lambda m, i: F.struct(
            F.lit(number).alias("kind"), i.alias("nth"), F.length(m["before"]).alias("gap"), F.length(m["found"]).alias("n"), m["secret"].alias("secret")
        ),
    )
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,n:int,secret:string>>")
    return F.when(F.regexp(text, pattern), matches).otherwise(none)


def scan_secrets(docs: DataFrame, folder: str, repository: str = "doc_id", owner: str = "source", copied_owners: int = 3, copied_repositories: int = 20) -> DataFrame:
    """Per row doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live and n_example.

    ``spans`` lists kind:start:end in code points, end exclusive, by start. base_sha256 is the
    digest of the same list without the anonymous kinds. Secrets that ``copied_owners`` owners or
    ``copied_repositories`` repositories hold, or more, count as examples, the others as live. A missing text counts as empty and has no spans; a missing
    owner is an owner of its own.
    """
    text = own_text()
    found = docs.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", F.col(repository).cast("string").alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("\0")).alias("owner"),
        F.concat(*[_matches(text, i, kind) for i, kind in enumerate(KINDS)]).alias("found"),
    )
    found = stored(found, folder, "found")
    in_order = Window.partitionBy("row_no", "m.kind").orderBy("m.nth").rowsBetween(Window.unboundedPreceding, 0)
    names = F.array(*[F.lit(k.name) for k in KINDS])
    least = F.array(*[F.lit(k.least) for k in KINDS])
    anonymous = F.array(*[F.lit(k.anonymous) for k in KINDS])
    of_kind = (F.col("kind") + 1).cast("int")
    spans = (
        found.select("row_no", "repository", "owner", F.explode("found").alias("m"))
        .withColumn("end", F.sum(F.col("m.gap") + F.col("m.n")).over(in_order))
        .select("row_no", "repository", "owner", "m.kind", (F.col("end") - F.col("m.n")).alias("start"), "end", F.xxhash64("m.secret").alias("hash"), F.length("m.secret").alias("n"))
        .where(F.col("n") >= F.element_at(least, of_kind))
        .drop("n")
    )
    # An anonymous value inside a named secret is that secret, not another one.
    outer = Window.partitionBy("row_no").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    named_end = F.max(F.when(~F.element_at(anonymous, of_kind), F.col("end"))).over(outer)
    spans = spans.withColumn("inside", F.element_at(anonymous, of_kind) & (F.coalesce(named_end, F.lit(0)) > F.col("start"))).where("NOT inside").drop("inside")
    spans = stored(spans, folder, "spans")

    # Owners are counted in steps, each of which adds up before it shuffles: a secret may be everywhere.
    owned = spans.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    copies = owned.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    copied = stored(copies.where((F.col("owners") >= copied_owners) | (F.col("repositories") >= copied_repositories)), folder, "copied")
    judged = spans.join(copied.select("hash", F.lit(True).alias("copied")), "hash", "left").withColumn("live", F.col("copied").isNull())
    judged = judged.where(~F.element_at(anonymous, of_kind) | F.col("live"))
    named = F.struct("start", "kind", F.concat_ws(":", F.element_at(names, of_kind), "start", "end").alias("span"), (~F.element_at(anonymous, of_kind)).alias("base"))
    per_row = judged.groupBy("row_no").agg(
        *[F.count_if(F.col("kind") == i).alias(f"n_{k.name}") for i, k in enumerate(KINDS)],
        F.sort_array(F.collect_list(named)).alias("listed"), F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example"),
    )
    listed = F.coalesce("listed", F.array().cast("array<struct<start:bigint,kind:int,span:string,base:boolean>>"))
    joined = found.select("row_no", "doc_id").join(per_row, "row_no", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "doc_id", count("n_assign"), count("n_access"), count("n_hex"),
        F.sha2(F.array_join(F.filter(listed, lambda s: s["base"])["span"], ","), 256).alias("base_sha256"),
        F.array_join(listed["span"], ",").alias("spans"), count("n_live"), count("n_example"),
    )
