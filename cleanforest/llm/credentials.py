"""Credential scanning with corpus-wide ownership frequencies.

Three patterns find credentials in every text.  Longer mixed tokens are
candidates: how many repositories and owners share a value decides whether it
is a widely copied example or a live-looking credential of one owner.  All of
it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .common import fresh

# Kind -> (pattern, group that must be long enough, its least length), in listing order.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]{24,})", 1, 24),
}
# Letters and digits mixed in one run, as keys of unnamed services look.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?=[0-9A-Z+/_-]*[a-z])"
             r"([A-Za-z0-9+/_-]{24,})")
COMMON_OWNERS = 3
COMMON_REPOS = 10
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    Spark returns matches without positions, so these are summed up from the
    lengths of the matches and of the pieces between them, in code points.
    A match whose ``group`` is shorter than ``least`` is left out.
    """
    whole = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    found = F.arrays_zip(whole.alias("whole"), value.alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), match["value"].alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(F.length(match["value"]) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step)["spans"]).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def scan(docs: DataFrame, id_col: str, text_col: str, repo: Column, owner: Column) -> DataFrame:
    """Columns (id, repo, owner, base, more): the spans of the three patterns and
    the candidates that overlap none of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), repo.cast("string").alias("repo"),
                       owner.cast("string").alias("owner"), F.concat(*[
                           find_spans(text, kind, rank, *rule)
                           for rank, (kind, rule) in enumerate(KINDS.items())]).alias("found"),
                       find_spans(text, "token", len(KINDS), CANDIDATE, 1, 24).alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists(
        "base", lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))
    return (rows.withColumn("base", F.array_sort("found")).withColumn("more", apart)
            .select("id", "repo", "owner", "base", "more"))


def judge_values(scanned: DataFrame, common_owners: int = COMMON_OWNERS,
                 common_repos: int = COMMON_REPOS) -> DataFrame:
    """One row per distinct value: its hash, repositories, owners and ``example``,
    true where at least ``common_owners`` owners or ``common_repos`` repositories
    share it.

    Counts are exact.  Spark deals them by value and repository or owner first,
    so a value copied into a third of all rows stays cheap.
    """
    values = (scanned.select("repo", "owner", F.explode(F.concat("base", "more")).alias("span"))
              .select(F.xxhash64("span.value").alias("value_hash"), "repo", "owner"))
    return (values.groupBy("value_hash")
            .agg(F.count_distinct("repo").alias("repos"),
                 F.count_distinct("owner").alias("owners"))
            .withColumn("example", (F.col("owners") >= common_owners) | (F.col("repos") >= common_repos)))


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     repo: Column | None = None, owner: Column | None = None,
                     common_owners: int = COMMON_OWNERS, common_repos: int = COMMON_REPOS) -> DataFrame:
    """Columns (id, base, spans) for every document.

    ``base`` holds the spans of the three patterns; ``spans`` adds candidates
    that few owners and repositories share, each with ``example`` telling whether its value is
    a widely copied example.  Null and empty texts have no spans.  Rows with a
    repeated or null id keep their own spans.
    """
    repo = F.col(id_col) if repo is None else repo
    owner = F.lit(None) if owner is None else owner
    scanned = cut_lineage(scan(docs, id_col, text_col, repo, owner)
                          .withColumn("row", F.monotonically_increasing_id()))
    verdicts = judge_values(scanned, common_owners, common_repos)
    spans = (scanned.where(F.size("base") + F.size("more") > 0)
             .select("row", F.explode(F.concat("base", "more")).alias("span"))
             .withColumn("value_hash", F.xxhash64("span.value"))
             .join(verdicts.select("value_hash", "example"), "value_hash")
             .where((F.col("span.rank") < len(KINDS)) | ~F.col("example"))
             .groupBy("row").agg(F.array_sort(F.collect_list(
                 F.struct("span.start", "span.rank", "span.kind", "span.end", "example"))).alias("spans")))
    return (scanned.join(spans, "row", "left")
            .select(F.col("id").alias(id_col), "base", F.coalesce(
                "spans", F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,example:boolean>>")
            ).alias("spans")))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credential counts and spans of every document; a source is an owner."""
    found = find_credentials(read_table(spark, folder, "documents"), owner=F.col("source"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined("base"), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           owner: Column | None = None) -> DataFrame:
    """The documents with every credential replaced by a marker.

    Live-looking ones become ``[credential]``, widely copied ones
    ``[example credential]``; other columns and other text stay as they are.
    Rows with equal ids share their spans only if their texts are equal.
    """
    key, hashed, spans = (fresh(docs, n) for n in ("span_id", "text_hash", "spans"))
    keyed = docs.withColumn(hashed, F.xxhash64(F.col(id_col), F.col(text_col)))
    found = (find_credentials(keyed, hashed, text_col, repo=F.col(id_col), owner=owner)
             .where(F.size("spans") > 0)
             .groupBy(F.col(hashed).alias(key)).agg(F.first("spans").alias(spans)))
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.when(span["example"], "[example credential]").otherwise("[credential]")
        inside = span["start"] < state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["out"]).otherwise(F.concat(state["out"], kept, mark)).alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = keyed.join(found, keyed[hashed] == found[key], "left")
    return joined.withColumn(text_col, F.when(F.col(spans).isNull(), text).otherwise(done)).select(docs.columns)
