"""SentencePiece BPE encoding and decoding with a table of last tokens.

Byte-pair merges give every text exactly one token sequence, and dropping its
last token leaves the sequence of a shorter text.  So it is enough to store,
for each prefix, its last token: an automaton proposes the vocabulary entries
that end there, and the one that is compatible with the last token before it
wins.  Reading the table backwards recovers the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ..session import ship_package
from ..sources.tables import read_table

MODEL_NAME = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_PARTS = 400_000
CACHED_WORDS = 400_000
CACHED_PAIRS = 300_000
CACHED_LENGTH = 64
# Letters never share a piece with other characters, so they encode on their own.
LETTERS = "[^\\W\\d_¹²³]"
PART = re.compile(f"{SPACE}*{LETTERS}+|{SPACE}*(?:(?!{LETTERS})[^{SPACE}])+|{SPACE}+")
NORMAL, BYTE = 1, 6


class RecentCache:
    """A bounded map: once full, only what is used again moves on."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key: str) -> tuple[int, ...] | None:
        found = self.new.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key: str, value: tuple[int, ...]) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class PieceCodec:
    """Encodes and decodes like the library does for a BPE model with byte
    fallback, a leading space and no other normalisation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or spec.precompiled_charsmap
                or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
                or not proto.trainer_spec.byte_fallback):
            raise ValueError("only BPE models with byte fallback and no normalisation are supported")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if any(len(PART.findall(piece)) > 1 for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        values = {i: b for b, i in self.bytes.items()}
        self.surface = [bytes([values[i]]) if i in values
                        else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b""
                        for i, p in enumerate(proto.pieces)]
        self.text_ids = [str(i) for i in range(len(proto.pieces))]
        self.ends = ahocorasick.Automaton()
        for piece in self.ids:
            if piece.strip(SPACE) or piece == SPACE:
                self.ends.add_word(piece, piece)
        self.ends.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.parts = RecentCache(CACHED_PARTS)
        self.words = RecentCache(CACHED_WORDS)
        # Token -> its left and right growth: (token, score at which it exists), smallest first.
        self.grown: dict[str, tuple[list, list]] = {}

    def merge(self, text: str, halves: list | None = None) -> list[str]:
        """Plain byte-pair merging: the best-scored neighbours first, the left one
        of equals.  ``halves`` receives the two sides of every merge."""
        pieces: list[str | None] = list(text)
        after = [*range(1, len(pieces)), -1]
        before = [*range(-1, len(pieces) - 1)]
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (joined := pieces[left] + pieces[right]) in self.scores:
                heapq.heappush(queue, (-self.scores[joined], left, right, joined))

        for i in range(len(pieces) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if pieces[left] is None or pieces[right] is None or pieces[left] + pieces[right] != joined:
                continue
            if halves is not None:
                halves.append((pieces[left], pieces[right]))
            pieces[left], pieces[right] = joined, None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in pieces if p is not None]

    def growth(self, token: str) -> tuple[list, list]:
        """How a token's first and last part grow from one character to the token.

        A merge waits for its halves, so a part exists once merging has come down
        to the lowest score among the merges inside it.
        """
        known = self.grown.get(token)
        if known is None:
            halves: list[tuple[str, str]] = []
            whole = len(token) < 2 or self.merge(token, halves) == [token]
            if len(token) < 2 or not whole:
                known = ([(token, 0.0)], [(token, 0.0)]) if whole else ([], [])
            else:
                first, second = self.growth(halves[-1][0]), self.growth(halves[-1][1])
                ready = min(self.scores[token], first[0][-1][1], second[0][-1][1])
                known = (first[0] + [(token, ready)], second[1] + [(token, ready)])
            self.grown[token] = known
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' joint text gives the two tokens again.

        Both tokens grow side by side, the better-scored merge first; they fail if
        their touching parts would join before either grows on.
        """
        lefts, rights = self.growth(left)[1] if left else [("", 0.0)], self.growth(right)[0]
        if not lefts or not rights:
            return False
        i = j = 0
        while left:
            (a, ready_a), (b, ready_b) = lefts[i], rights[j]
            next_a = lefts[i + 1][1] if i + 1 < len(lefts) else float("-inf")
            next_b = rights[j + 1][1] if j + 1 < len(rights) else float("-inf")
            score = self.scores.get(a + b)
            if score is not None:
                joins = min(score, ready_a, ready_b)
                if joins == next_a or joins == next_b:
                    return self.merge(left + right) == [left, right]
                if joins > next_a and joins > next_b:
                    return False
            if next_a == next_b == float("-inf"):
                return True
            if next_a >= next_b:
                i += 1
            else:
                j += 1
        return True

    def last_tokens(self, word: str) -> list[str]:
        """The last token of every prefix of ``word``, the empty prefix first."""
        last = [""] * (len(word) + 1)
        known = self.pairs
        for end, piece in self.ends.iter(word):
            if last[end + 1]:
                continue
            start = end + 1 - len(piece)
            # A character outside the vocabulary stands alone.
            pair = ((last[start] or word[start - 1]) if start else "", piece)
            fits = known.get(pair)
            if fits is None:
                if len(known) >= CACHED_PAIRS:
                    known.clear()
                fits = known[pair] = self.compatible(*pair)
            if fits:
                last[end + 1] = piece
        return [token or word[place - 1:place] for place, token in enumerate(last)]

    def part_ids(self, part: str) -> tuple[int, ...]:
        """Ids of one word with the spaces before it."""
        word = part.lstrip(SPACE)
        spaces = len(part) - len(word)
        if word and spaces:
            word, spaces = SPACE + word, spaces - 1
        last = self.last_tokens(word)
        tokens, end = [], len(word)
        while end:
            tokens.append(last[end])
            end -= len(last[end])
        if tokens and tokens[-1] == SPACE:
            tokens.pop()
            spaces += 1
        # Pieces of spaces only score lowest: they join once all words have merged.
        tokens += reversed(_space_pieces(self, spaces)) if spaces else []
        return tuple(chain.from_iterable(
            (self.ids[t],) if t in self.ids else (self.bytes[b] for b in t.encode())
            for t in reversed(tokens)))

    def split_ids(self, text: str) -> tuple[int, ...]:
        """Ids of a text whose spaces are marked, part by part."""
        found = []
        for part in PART.findall(text):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.part_ids(part)
                if len(part) <= CACHED_LENGTH:
                    self.parts.put(part, ids)
            found.append(ids)
        return tuple(chain.from_iterable(found))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            return list(self.split_ids(SPACE + text.replace(" ", SPACE)))
        found = []
        recent = self.words.new.get
        for word in text.split(" "):
            ids = recent(word)
            if ids is None:
                ids = self.words.get(word)
                if ids is None:
                    ids = self.split_ids(SPACE + word)
                    if len(word) <= CACHED_LENGTH:
                        self.words.put(word, ids)
                recent = self.words.new.get
            found.append(ids)
        return list(chain.from_iterable(found))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=256)
def _space_pieces(codec: PieceCodec, spaces: int) -> list[str]:
    return codec.merge(SPACE * spaces)


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read())


def ship_model(spark: SparkSession, path: str) -> Callable[[], PieceCodec]:
    """Send a model file to all executors; returns what opens it there."""
    name = os.path.basename(path)
    spark.sparkContext.addFile(path)
    return lambda: _codec(name)


def model_path(folder: str | None = None) -> str:
    """The model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_NAME)


def tokenize(text: Column, open_codec: Callable[[], PieceCodec]) -> Column:
    """Struct (ids, decoded) of a text column; a null text is encoded as empty."""

    @F.pandas_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = open_codec()
        for texts in batches:
            ids = [codec.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return run(text)


def token_digests(docs: DataFrame, model: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Columns (id, n_tokens, ids_sha256, decoded_sha256) for every document.

    The digests cover the decimal ids joined by commas and the decoded text.
    Null and empty texts have no tokens.  Digests are taken beside the codec, so
    that neither ids nor texts travel back.
    """
    ship_package(docs.sparkSession)
    open_codec = ship_model(docs.sparkSession, model)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = open_codec()
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text or "")
                listed = ",".join(map(codec.text_ids.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                             hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col), run(F.col(text_col)).alias("digest")).select(id_col, "digest.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, folder, "documents"), model_path())
