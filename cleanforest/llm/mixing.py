"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is *r* times its size needs every document *r* times on
average.  Whole copies are certain; the fractional rest is a probability.  Two
documents at a time exchange probability, weighted by their sizes, until one of
them is settled, so that the words taken from the source stay the same at every
step.  Blocks of documents settle side by side and leave one open document
each; these meet in the next level of a reduction tree.  Documents too long for
a block are drawn first, and the rest of their source makes up for them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from ..sources.tables import read_table
from .common import WORD, fresh, number_rows

BLOCK_ROWS = 2_000
# A document with more than this part of a block's usual words is drawn before the blocks.
LONG_PART = 1 / 8
MOST_COPIES = 3.0
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to rows (source, source_size, rows).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size.  A share above ``most`` times the source's size stops there,
    and the excess is shared again by weight.  That is one water level: sources
    are ordered by the level at which they stop, and the level that holds the
    rest follows from running sums.
    """
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)),
        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
         % len(weights) + 1).cast("int")))
    total = F.sum("source_size").over(Window.partitionBy())
    limit = F.col("source_size") * F.lit(most)
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    levels = ranked.withColumn("level", (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                               / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    water = F.max(fits).over(Window.partitionBy())
    return levels.withColumn("target", F.least(limit, F.coalesce(water, F.lit(float("inf"))) * F.col("weight")))


def takes_extra(share: float, size: float, wanted: float, room: float, draw: float) -> bool:
    """Whether a long document is taken once more than its whole copies.

    ``share`` is its open part.  Other documents can take between 0 and ``room``
    words more and are to take ``wanted``.  If they can make up for both outcomes,
    the draw decides, otherwise the outcome that ends nearer to the target.
    """
    missed = [max(-w, w - room, 0) for w in (wanted - (1 - share) * size, wanted + share * size)]
    return draw < share if missed[0] == missed[1] else missed[0] < missed[1]


def settle(size: np.ndarray, copies: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Pivotal rounding: copy counts become whole, at most one stays fractional.

    Rows come largest first.  The sum of size x copies is kept.  An open document
    twice as large as all that follow is drawn on its own, and the words gained or
    lost are spread over the rest, so that a short document is the last one open.
    Where the rest cannot take them all, the draw gives way to the target.
    Documents of size 0 take no part.
    """
    copies = np.where(np.abs(copies - np.round(copies)) <= 1e-9, np.round(copies), copies).astype(float)
    low = np.floor(copies + 1e-9)
    rows = np.flatnonzero((np.abs(copies - np.round(copies)) > 1e-9) & (size > 0))
    words = np.append(np.cumsum(size[rows][::-1])[::-1], 0)
    still = -1
    for place, i in enumerate(rows):
        if still >= 0 and size[i] * 2 < size[still]:
            rest, room = rows[place:], words[place]
            part, share = copies[rest] - low[rest], copies[still] - low[still]
            wanted = float(part @ size[rest])
            extra = takes_extra(share, size[still], wanted, room, draws[still] * 8191 % 1)
            now = min(max(wanted + (share - extra) * size[still], 0.0), room)
            copies[still], still = low[still] + extra, -1
            if now in (0.0, room):
                copies[rest] = low[rest] + (now > 0)
                return copies
            copies[rest] = low[rest] + (part * now / wanted if now < wanted else
                                        1 - (1 - part) * (room - now) / (room - wanted))
        if still < 0:
            still = i
            continue
        a, b = still, i
        up = min((low[a] + 1 - copies[a]) * size[a], (copies[b] - low[b]) * size[b])
        down = min((copies[a] - low[a]) * size[a], (low[b] + 1 - copies[b]) * size[b])
        moved = up if draws[i] * (up + down) < down else -down
        copies[a] += moved / size[a]
        copies[b] -= moved / size[b]
        still = -1
        for k in (a, b):
            if abs(copies[k] - round(copies[k])) < 1e-9:
                copies[k] = round(copies[k])
            else:
                still = k
    return copies


def _in_order(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The rows, long documents first, and their draws from 0 to 1."""
    rows = rows.sort_values(["size", "draw", "id", "row"], ascending=[False, True, True, True], ignore_index=True)
    return rows, (rows["draw"].to_numpy(np.int64) >> 11 & (1 << 52) - 1) / float(1 << 52)


def _draw_long(rows: pd.DataFrame) -> pd.DataFrame:
    """Draw a source's long documents one by one against all its other words."""
    rows, draws = _in_order(rows)
    ratio = rows["copies"].iloc[0]
    low = np.floor(ratio + 1e-9)
    share = max(ratio - low, 0.0)
    room = float(rows["source_size"].iloc[0] - rows["size"].sum())
    wanted, copies = share * room, []
    for size, draw in zip(rows["size"].tolist(), draws):
        extra = share > 1e-9 and takes_extra(share, size, wanted, room, draw)
        wanted += (share - extra) * size
        copies.append(low + extra)
    rows["copies"] = copies
    return rows


def _settle_block(block: pd.DataFrame) -> pd.DataFrame:
    """Settle one block, long documents first, so that a short one is left open."""
    block, draws = _in_order(block)
    block["copies"] = settle(block["size"].to_numpy(float), block["copies"].to_numpy(), draws)
    return block


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = 7,
        block_rows: int = BLOCK_ROWS, row_col: str | None = None) -> DataFrame:
    """Columns (id, size, source_size, target, copies) for every document, and
    ``row_col``, a whole number that tells rows apart, if given.

    Sizes count words.  Null texts have size 0 and keep the copies that their
    source's ratio rounds down to.  Draws come from a hash of id, size and seed,
    so a rerun takes the same documents; rows that repeat an id with the same
    size draw alike but are settled one by one.
    """
    ship_package(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    id_type = docs.schema[id_col].dataType
    rows = cut_lineage(docs.select(F.col(id_col).cast("string").alias("id"),
                                   F.col(source_col).cast("string").alias("source"), size.alias("size"),
                                   (F.col(row_col) if row_col else F.lit(0)).cast("long").alias("row")))
    targets = cut_lineage(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")),
        weights, most)).withColumnRenamed("source", "name")
    draw = F.xxhash64(F.lit(seed), "id", "size")
    blocks = F.ceil(F.col("rows") / block_rows)
    open_rows = (rows.join(targets, F.col("source").eqNullSafe(F.col("name")))
                 .select("id", "row", "source", "size", "source_size", "target", draw.alias("draw"),
                         F.pmod(F.xxhash64("id", "size", F.lit("block")), blocks).alias("block"),
                         F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")),
                                    F.lit(0.0)).alias("copies")))
    most_blocks = -(-(targets.agg(F.max("rows")).first()[0] or 1) // block_rows)
    whole = (F.col("copies") == F.floor("copies")) | (F.col("size") == 0)
    done = None
    if most_blocks > 1:
        block_words = F.col("source_size") / F.ceil(F.col("rows") / block_rows)
        is_long = (F.col("rows") > block_rows) & (F.col("size") > block_words * LONG_PART)
        counted = open_rows.join(F.broadcast(targets.select("name", "rows")), F.col("source").eqNullSafe(F.col("name")))
        done = cut_lineage(counted.where(is_long).select(open_rows.columns)
                           .groupBy("source").applyInPandas(_draw_long, open_rows.schema))
        taken = done.groupBy(F.col("source").alias("of")).agg(
            F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("long_size"))
        low = F.floor(F.col("copies") + 1e-9)
        rest = F.try_divide(F.col("target") - F.col("taken"), F.col("source_size") - F.col("long_size"))
        open_rows = (counted.where(~is_long).join(F.broadcast(taken), F.col("source").eqNullSafe(F.col("of")), "left")
                     .withColumn("copies", F.when(F.col("of").isNull() & F.col("taken").isNull(), F.col("copies"))
                                 .otherwise(F.least(F.greatest(rest, low), low + 1)))
                     .select(open_rows.columns))
    while True:
        level = cut_lineage(open_rows.groupBy("source", "block").applyInPandas(_settle_block, open_rows.schema))
        if most_blocks == 1:
            settled = level
        else:
            settled = level.where(whole)
        done = settled if done is None else done.union(settled)
        if most_blocks == 1:
            break
        open_rows = level.where(~whole).withColumn("block", F.floor(F.col("block") / block_rows))
        most_blocks = -(-most_blocks // block_rows)
    # The last open document of a source goes to its nearer count.
    copies = F.when(F.col("size") > 0, F.round("copies")).otherwise(F.floor("copies"))
    return done.select(F.col("id").cast(id_type).alias(id_col), "size", "source_size", "target",
                       copies.cast("int").alias("copies"), *([F.col("row").alias(row_col)] if row_col else []))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      source_col: str = "source") -> DataFrame:
    """The mixed documents: each row as many times as the mix takes it."""
    key, copies = fresh(docs, "row_key"), fresh(docs, "copies")
    rows = number_rows(docs, key)
    taken = mix(rows, id_col, text_col, source_col, row_col=key).select(key, F.col("copies").alias(copies))
    times = F.explode(F.array_repeat(F.lit(1), F.col(copies)))
    return rows.join(taken, key).withColumn(copies, times).select(docs.columns)
