"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

Merging pairs in rank order is the usual way to encode a word. The same tokens
come from walking through the word once: take the longest token that fits,
check that it may stand after the one before it, try shorter ones if not, and
step back where none fits. Two tokens may stand side by side exactly if
merging their joined text would give these two again, so a sequence in which
every neighbouring pair passes is the one that merging gives. An end that once
failed is never tried again, which keeps the walk linear.
"""

from __future__ import annotations

import functools

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.columns import with_python_columns
from pricetide.llm.words import WordEncoder, byte_letters, read_tokenizer, tokenizer_path

_END = "\n"  # closes a word; no vocabulary string holds it


class MergeTable:
    """The vocabulary of a word-end BPE file as an automaton and a pair check."""

    def __init__(self, path: str):
        model, self.special = read_tokenizer(path)
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {i: 0 for i in vocabulary.values()}  # of the merge that makes a token; 0: a single letter
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges, 1):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merged[left, right] = rank
            self.rank[whole], self.halves[whole] = rank, (left, right)
        self.automaton = ahocorasick.Automaton()
        self.by_text: dict[str, int] = {}
        made = set(self.halves) | {i for t, i in vocabulary.items() if len(t.removesuffix(suffix)) == 1}
        for token, i in vocabulary.items():
            if i in made:  # special tokens are not
                text = token.removesuffix(suffix) + _END if token.endswith(suffix) else token
                self.by_text[text] = i
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.length = {i: len(t) for t, i in self.by_text.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.letters = {b: c for c, b in byte_letters().items()}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens gives the two again.

        Goes back in time from the finished tokens: at each step the part that
        was made last comes apart again. The two would have grown together if a
        merge of the facing parts came before both parts were used up.
        """
        pair = left, right
        if (known := self.compatible.get(pair)) is not None:
            return known
        left_used = right_used = len(self.merged) + 1
        fits = True
        while True:
            joined = self.merged.get((left, right))
            # Of equal merges the leftmost comes first.
            if joined is not None and joined < left_used and joined <= right_used:
                fits = False
                break
            if self.rank[left] > self.rank[right]:
                left_used, left = self.rank[left], self.halves[left][1]
            elif self.rank[right]:
                right_used, right = self.rank[right], self.halves[right][0]
            else:
                break
        if len(self.compatible) > 200_000:
            self.compatible.clear()
        self.compatible[pair] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one word or punctuation run."""
        word = "".join(map(self.letters.__getitem__, piece.encode())) + _END
        if word in self.by_text:
            return [self.by_text[word]]
        longest: list[int | None] = [None] * len(word)
        for end, (length, token) in self.automaton.iter(word):
            longest[end - length + 1] = token  # ends rise, so the last one stays
        open_end = [True] * (len(word) + 1)
        open_end[len(word) - 1] = False  # the closing mark is no token by itself
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None:
                end = at + self.length[token]
                if open_end[end] and (not tokens or self.may_follow(tokens[-1], token)):
                    break
                token = self.shorter(word, at, end)
            if token is None:
                open_end[at] = False
                token = tokens.pop()
                at -= self.length[token]
                token = self.shorter(word, at, at + self.length[token])
            else:
                tokens.append(token)
                at = end
                token = longest[at] if at < len(word) else None
        return tokens

    def shorter(self, word: str, start: int, end: int) -> int | None:
        """The longest token that starts at `start` and ends before `end`."""
        for stop in range(end - 1, start, -1):
            if (token := self.by_text.get(word[start:stop])) is not None:
                return token
        return None

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [np.array(self.encode_piece(p), dtype="<u4").tobytes() for p in pieces]


@functools.lru_cache(maxsize=2)
def merge_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file."""
    table = MergeTable(path)
    return WordEncoder(table.special, table.encode_pieces)


class OffsetTable:
    """Strings by number in one block of bytes; joins those of many numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.block = np.frombuffer(b" ".join(strings) + b" ", dtype=np.uint8)
        sizes = np.array([len(s) + 1 for s in strings])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    def joined(self, ids: np.ndarray) -> bytes:
        """The strings of `ids` with one space between them."""
        if not len(ids):
            return b""
        starts = self.starts[ids]
        sizes = self.starts[ids + 1] - starts
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
        return self.block[places[:-1]].tobytes()


@functools.lru_cache(maxsize=2)
def decoder_table(path: str) -> OffsetTable:
    model, special = read_tokenizer(path)
    names = {i: t for t, i in [*model["vocab"].items(), *special.items()]}
    return OffsetTable([names.get(i, "").encode() for i in range(max(names) + 1)])


@functools.lru_cache(maxsize=2)
def decimal_table(size: int) -> OffsetTable:
    return OffsetTable([b"%d" % i for i in range(size)])


def encode_texts(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`df` with the token ids of each whole text, as little-endian unsigned 32-bit bytes.

    A null text counts as empty and gives no ids; equal rows give equal ids.
    Other columns stay, and a column already called `ids` is replaced.
    """
    return with_python_columns(df, text, f"`{ids}` binary", lambda: lambda texts: [
        merge_encoder(path).encode([t or "" for t in texts])])


def decode_ids(df: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """`df` with `decoded`, the vocabulary strings of each row's ids, and `decimals`, the ids themselves.

    Both are joined by spaces; null or no ids give empty texts.
    """
    def start():
        strings = decoder_table(path)
        numbers = decimal_table(len(strings.starts) - 1)

        def decode(rows):
            arrays = [np.frombuffer(r or b"", dtype="<u4").astype(np.int64) for r in rows]
            return [[table.joined(a).decode() for a in arrays] for table in (strings, numbers)]
        return decode

    return with_python_columns(df, ids, "decoded string, decimals string", start, slice_size=1_000_000)


def document_token_digests(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, path).select("doc_id", "ids")
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return decode_ids(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        digest("decimals").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))
