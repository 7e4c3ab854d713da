"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document.  A visitor
flattens them in order: text is escaped, everything else becomes a placeholder
whose attachment reference and expanded token count are recorded beside it.
Turns are formatted row by row, so a conversation of any length is fine.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

PART = "struct<type:string,text:string,ref:string,tokens:int>"
TURN_START, TURN_END, ROLE_END = "<|turn|>", "<|end|>", "<|says|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Strings that steer a model: this template's own marks and those of common chat templates.
CONTROLS = (TURN_START, TURN_END, ROLE_END, *PLACEHOLDERS.values(), "<s>", "</s>", "[INST]", "[/INST]",
            "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>")


def escape(text: Column) -> Column:
    """Break up control strings: a backslash follows their first character, and
    backslashes that are there already are doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    firsts = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
    rests = "|".join(sorted({re.escape(c[1:]) for c in CONTROLS}))
    return F.regexp_replace(doubled, f"([{firsts}])(?={rests})", r"$1\\!")


def unescape(text: str) -> str:
    """The text before escaping."""
    return re.sub(r"\\(.)", lambda m: "" if m[1] == "!" else m[1], text, flags=re.S)


def text_parts(text: Column) -> Column:
    """A plain text as a message of one part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def visit(parts: Column) -> Column:
    """All parts as they stand in the prompt; an unknown type reads as text.

    Neighbouring texts are joined before they are escaped, so that no control
    string can be put together from several parts.
    """
    marks = F.create_map(*[F.lit(x) for pair in PLACEHOLDERS.items() for x in pair])

    def add(state: Column, part: Column) -> Column:
        mark = F.element_at(marks, part["type"])
        text = F.concat(state["text"], F.coalesce(part["text"], F.lit("")))
        return F.when(mark.isNull(), F.struct(state["done"].alias("done"), text.alias("text"))).otherwise(
            F.struct(F.concat(state["done"], escape(state["text"]), mark).alias("done"), F.lit("").alias("text")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    return F.aggregate(parts, start, add, lambda state: F.concat(state["done"], escape(state["text"])))


def format_turns(messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """Format every message: columns (conversation, turn, role, formatted,
    loss_start, loss_end, attachments, attachment_tokens).

    ``formatted`` joined by turn is the conversation.  The loss span is that part
    of it, in code points, which a model learns: the content of assistant turns.
    ``attachments`` lists (type, ref, tokens) in placeholder order.  Null parts and
    texts are empty; a null role reads as an empty one.
    """
    content = visit(F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>")))
    head = F.concat(F.lit(TURN_START), escape(F.coalesce(F.col(role_col), F.lit(""))), F.lit(ROLE_END))
    files = F.filter(F.col(parts_col), lambda p: p["type"].isin(*PLACEHOLDERS))
    learned = F.coalesce(F.col(role_col) == "assistant", F.lit(False))
    rows = messages.select(F.col(conv_col), F.col(turn_col), F.col(role_col), head.alias("head"),
                           content.alias("content"), learned.alias("learned"),
                           F.transform(files, lambda p: F.struct(p["type"], p["ref"], p["tokens"])).alias("attachments"))
    return rows.select(
        conv_col, turn_col, role_col, F.concat("head", "content", F.lit(TURN_END)).alias("formatted"),
        F.when(F.col("learned"), F.length("head")).alias("loss_start"),
        F.when(F.col("learned"), F.length("head") + F.length("content")).alias("loss_end"), "attachments",
        F.aggregate("attachments", F.lit(0), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))).alias("attachment_tokens"))


def read_back(formatted: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Digest every formatted conversation by parsing the prompt itself.

    Columns (conversation, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars).  Turns pass in order through running digests, so a very
    long conversation needs no more memory than a short one.  Equal turn numbers
    are ordered by their formatted text.
    """
    ship_package(formatted.sparkSession)
    kind = dict(formatted.dtypes)[conv_col]
    turn = re.compile(f"{re.escape(TURN_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}", re.S)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None

        def close() -> list:
            return [now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        for batch in batches:
            done = []
            for conv, text, start, end in zip(batch["conv"], batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if now is None or conv != now[0]:
                    if now is not None:
                        done.append(close())
                    now, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for match in turn.finditer(text):
                    role, content = unescape(match[1]), unescape(match[2])
                    state[0] += 1
                    state[1].update(f"{role}\n{content}\n".encode())
                if start == start and start is not None:
                    learned = unescape(text[int(start):int(end)])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=names)
        if now is not None:
            yield pd.DataFrame([close()], columns=names)

    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (formatted.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).alias("turn"),
                             "formatted", "loss_start", "loss_end")
            .repartition("conv").sortWithinPartitions("conv", "turn", "formatted").drop("turn")
            .mapInPandas(run, "conv string, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long")
            .withColumn("conv", F.col("conv").cast(kind)).withColumnRenamed("conv", conv_col))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain (conv_id, turn, role, text) rows and digest the result."""
    parts = messages.select("conv_id", "turn", "role", text_parts(F.coalesce("text", F.lit(""))).alias("parts"))
    return read_back(format_turns(parts))
