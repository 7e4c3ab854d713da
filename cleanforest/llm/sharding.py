"""Shards along a Hilbert curve over document metadata.

Source, language and length are quantised into cells of a cube.  A Hilbert
curve visits neighbouring cells one after the other, so a run of the curve
covers a compact box, and a query on any of the dimensions can skip most
shards.  Runs are cut where the bytes balance.  All of it is built from Spark's
own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import sum_before
from ..session import cut_lineage
from ..sources.tables import read_table

SHARDS = 8
BITS = 4
WHOLE_SHARE = 0.02
PIECES = 64


def hilbert_index(df: DataFrame, dims: list[str], bits: int, name: str) -> DataFrame:
    """Add column ``name``, the place on the Hilbert curve of the cell ``dims``.

    Every dimension holds an integer of ``bits`` bits.  From the top bit down,
    each level undoes the flips and swaps by which the curve enters its
    sub-cube; what is left is a Gray code, which a running exclusive-or decodes.
    """
    axes = [f"axis_{i}" for i in range(len(dims))]
    cells = df.select("*", *[F.col(d).cast("int").alias(a) for d, a in zip(dims, axes)])
    first = axes[0]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            inside = F.col(axis).bitwiseAND(F.lit(1 << level)) != 0
            if axis == first:
                cells = cells.withColumn(first, F.when(inside, F.col(first).bitwiseXOR(F.lit(low)))
                                         .otherwise(F.col(first)))
                continue
            swap = F.col(first).bitwiseXOR(F.col(axis)).bitwiseAND(F.lit(low))
            cells = (cells.withColumn("swap", F.when(inside, F.lit(low)).otherwise(swap))
                     .withColumn(axis, F.when(inside, F.col(axis)).otherwise(F.col(axis).bitwiseXOR(F.col("swap"))))
                     .withColumn(first, F.col(first).bitwiseXOR(F.col("swap"))))
    index, parity = F.lit(0).cast("long"), F.lit(0)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            bit = F.shiftright(F.col(axis), level).bitwiseAND(F.lit(1))
            parity = parity.bitwiseXOR(bit)
            index = F.shiftleft(index, 1) + parity
    return cells.withColumn(name, index).drop("swap", *axes)


def range_marks(rows: DataFrame, dims: list[str], cells: int) -> dict[str, list]:
    """For each column, the values after which a new one of ``cells`` ranges of about equal row counts begins.

    Numbers are cut at their quantiles. Texts are compared whole: their distinct
    values are put in order with the rows that each holds.
    """
    texts = [d for d in dims if dict(rows.dtypes)[d] == "string"]
    numbers = [d for d in dims if d not in texts]
    shares = [i / cells for i in range(1, cells)]
    found = rows.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.percentile_approx(d, shares, 1000).alias(d) for d in numbers]).first()
    marks = {d: sorted(set(found[d] or [])) for d in numbers}
    for d in texts:
        counts = rows.groupBy(F.col(d).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        place = [F.floor(n * cells / found["rows"]) for n in (F.col("before"), F.col("before") + F.col("n"))]
        # At most one value for each cell comes back.
        crossed = sum_before(counts, ["value"], "n", "before").where(place[0] < place[1])
        marks[d] = sorted(r.value for r in crossed.collect())
    return marks


def shard(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          dims: dict[str, Column] | None = None, shards: int = SHARDS, bits: int = BITS,
          whole_share: float = WHOLE_SHARE) -> DataFrame:
    """Columns (id, size, text_crc32, curve, shard, slot) for every document.

    Shards are runs of the curve with nearly equal bytes.  Equal texts stay in
    one shard unless they hold more than ``whole_share`` of all bytes; such a
    group is cut like single documents.  Null texts read as empty
    ones.  ``slot`` numbers a shard's rows from 0; repeated ids get their own.
    """
    dims = dims or {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")),
                    "length": F.coalesce(F.octet_length(text_col), F.lit(-1)).cast("double")}
    names = [f"dim_{i}" for i in range(len(dims))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("crc"), F.xxhash64(text, F.octet_length(text)).alias("key"),
        *[c.alias(n) for c, n in zip(dims.values(), names)]))
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"),
                           F.lit(0).cast("long").alias("curve"), F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    cells = {n: sum((F.when(F.col(n) > mark, 1).otherwise(0) for mark in marks), F.lit(0))
             for n, marks in range_marks(rows, names, 1 << bits).items()}

    # Equal texts are ordered as one, at the cell of their first document; pieces keep large groups divisible.
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("id", F.lit("piece")), F.lit(PIECES)).cast("int"))
    pieces = rows.groupBy("key", "piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"),
                                              F.min(F.struct("id", *names)).alias("first"))
    groups = pieces.groupBy("key").agg(F.sum("bytes").alias("group_bytes"), F.min("first").alias("first"))
    placed = hilbert_index(groups.select("key", "group_bytes", "first.*").select(
        "key", "group_bytes", *[c.alias(n) for n, c in cells.items()]), names, bits, "curve").drop(*names)
    ordered = cut_lineage(pieces.drop("first").join(placed, "key")
                          .repartitionByRange("curve", "key", "piece")
                          .withColumn("part", F.spark_partition_id()))
    # Running sums in two steps: over the parts, then inside each part.
    part_order, in_part = Window.orderBy("part"), Window.partitionBy("part").orderBy("curve", "key", "piece")
    offsets = ordered.groupBy("part").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).select(
        "part", (F.sum("bytes").over(part_order) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(part_order) - F.col("rows")).alias("rows_before"))
    summed = (ordered.join(F.broadcast(offsets), "part")
              .withColumn("start", F.col("bytes_before") + F.sum("bytes").over(in_part) - F.col("bytes"))
              .withColumn("row_start", F.col("rows_before") + F.sum("rows").over(in_part) - F.col("rows")))
    starts = summed.groupBy("key").agg(F.min("start").alias("group_start"))
    whole = F.col("group_bytes") <= whole_share * total
    middle = F.when(whole, F.col("group_start") + F.col("group_bytes") / 2).otherwise(F.col("start") + F.col("bytes") / 2)
    cut = cut_lineage(summed.join(starts, "key").select(
        "key", "piece", "curve", "row_start",
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")))
    firsts = cut.groupBy("shard").agg(F.min("row_start").alias("shard_start"))
    in_piece = Window.partitionBy("key", "piece").orderBy("id", "size")
    return (rows.withColumn("place", F.row_number().over(in_piece) - 1)
            .join(cut, ["key", "piece"]).join(F.broadcast(firsts), "shard")
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "curve", "shard",
                    (F.col("row_start") - F.col("shard_start") + F.col("place")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards being equal in bytes."""
    found = shard(read_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "curve")
