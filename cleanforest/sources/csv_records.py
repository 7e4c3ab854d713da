"""CSV records that span lines, read by many tasks.

Whether a line break ends a record depends on all quotes before it.  A line turns
the state before it (outside or inside quotes) into the state after it, and such
turns can be combined in any grouping.  So one pass sums up every block of a file
in parallel, the blocks' first states follow from these few numbers, and a second
pass cuts each block into records.  Only records that cross blocks are put
together from pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

# Whole fields from a field's start on, each with the comma before it.
_FIELDS = re.compile(r'(?:,(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+))*+')
# The rest of a quoted field, with its closing quote and what follows it.
_CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+')


def inside_after(line: str, inside: bool) -> bool:
    """Whether the line's end lies within quotes, given its beginning."""
    if '"' not in line:
        return inside
    at = 0
    if inside:
        closing = _CLOSING.match(line)
        if not closing:
            return True
        at = closing.end()
    else:
        line = "," + line
    # What is left starts with a quote that nothing closes.
    return _FIELDS.match(line, at).end() < len(line)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files in order, with the file and the block they start in."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _block_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block, whether its end lies within quotes if its start does not, and if it
    does; and whether quotes open at its start are closed in it."""
    names = ["file", "block", "plain", "quoted", "closed"]
    now, states, closed = None, [False, True], False
    for batch in batches:
        for file, block, line in zip(batch["file"], batch["block"], batch["value"]):
            if (file, block) != now:
                if now:
                    yield pd.DataFrame([(*now, *states, closed)], columns=names)
                now, states, closed = (file, block), [False, True], False
            if '"' in line:
                states = [inside_after(line, s) for s in states]
                closed |= not states[1]
    if now:
        yield pd.DataFrame([(*now, *states, closed)], columns=names)


def _cut(starts: dict[tuple[str, int], tuple[bool, int]]):
    """Lines to records, and to pieces of the records that cross blocks.

    ``origin`` is the block where the text's record starts; a block lets at most one
    record out, so the pieces of one record are those of one origin.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["file", "origin", "block", "crosses", "first", "text"]
        now, inside, origin, crosses, count, held = None, False, 0, False, 0, []

        def close(out: list, crosses: bool) -> None:
            out.append((now[0], origin, now[1], crosses, origin == 0 == now[1] and count == 0, "\n".join(held)))
            held.clear()

        for batch in batches:
            out: list = []
            for file, block, line in zip(batch["file"], batch["block"], batch["value"]):
                if (file, block) != now:
                    if held:
                        close(out, True)
                    now, count = (file, block), 0
                    inside, origin = starts[now]
                    crosses = inside
                if not inside and line in ("", "\r"):
                    continue
                held.append(line)
                inside = inside_after(line, inside)
                if not inside:
                    close(out, crosses)
                    origin, crosses, count = block, False, count + 1
            yield pd.DataFrame(out, columns=names)
        if held:
            out = []
            close(out, True)
            yield pd.DataFrame(out, columns=names)
    return run


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Columns (file, first, record): every non-blank CSV record of the files, with the line
    breaks inside its quotes; ``first`` marks a file's header.

    A byte-order mark and the carriage return before a record's end are removed.
    """
    ship_package(spark)
    lines = _lines(spark, path)
    turns = lines.mapInPandas(_block_turns, "file string, block long, plain boolean, quoted boolean, closed boolean")
    starts, file, inside, origin = {}, None, False, 0
    for row in turns.orderBy("file", "block").collect():  # one row for each block of a file
        if row["file"] != file:
            file, inside = row["file"], False
        starts[(file, row["block"])] = (inside, origin if inside else row["block"])
        if not inside or row["closed"]:  # what is open at the end was opened here
            origin = row["block"]
        inside = row["quoted"] if inside else row["plain"]
    found = lines.mapInPandas(_cut(starts), "file string, origin long, block long, crosses boolean, first boolean, text string")
    pieces = F.sort_array(F.collect_list(F.struct("block", "text")))
    joined = found.where("crosses").groupBy("file", "origin").agg(
        F.max("first").alias("first"), F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    text = F.regexp_replace("text", "\r$", "")
    return (found.where("not crosses").select("file", "first", "text").unionByName(joined.select("file", "first", "text"))
            .select("file", "first", F.when(F.col("first"), F.regexp_replace(text, "^\ufeff", "")).otherwise(text).alias("record")))
