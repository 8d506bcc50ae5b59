"""Token ids of whole texts from the tokenizer files' own rules.

Ids come as little-endian unsigned 32-bit bytes. They equal those of the
tokenizers library without truncation, padding or added special tokens; the
special tokens' own strings inside a text give their ids, as there.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex

# Words remembered per Python worker, about 60 MB; beyond that the memory starts afresh.
MEMORY_WORDS = 300_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file `name` in `folder`, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_tokenizer(path: str) -> tuple[dict, dict[str, int]]:
    """The model part of a tokenizer file, and its special tokens."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    return file["model"], {t["content"]: t["id"] for t in file["added_tokens"]}


# --- byte-level vocabulary ------------------------------------------------------

_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> Callable[[str], bytes]:
    """Encoder for a byte-level BPE file whose ids rise in merge order."""
    import tiktoken

    model, special = read_tokenizer(path)
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("file", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


# --- vocabulary with word ends ----------------------------------------------------

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_PIECES = regex.compile(_CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# The same classes within Latin-1, where the standard library's character sets are faster.
_LATIN_LETTERS, _LATIN_DIGITS, _LATIN_SPACE = "a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_LATIN_PIECES = re.compile(f"[{_LATIN_LETTERS}]+|{_CONTRACTIONS}|[{_LATIN_DIGITS}]"
                           f"|[^{_LATIN_LETTERS}{_LATIN_DIGITS}{_LATIN_SPACE}]+")


@functools.lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Finds characters that this Python's Unicode tables do not know, and all beyond U+FFFF."""
    unknown = [chr(c) for c in range(0x10000) if unicodedata.category(chr(c)) == "Cn"]
    return re.compile("[" + "".join(map(re.escape, unknown)) + "\U00010000-\U0010ffff]")


@functools.lru_cache(maxsize=1)
def _library_pieces() -> Callable[[str], list[str]]:
    """The same steps as `word_pieces` by the tokenizers library, which has Unicode tables of its own."""
    from tokenizers import Regex, normalizers, pre_tokenizers

    normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    split = pre_tokenizers.Split(Regex(_PIECES.pattern), "removed", invert=True)
    return lambda text: [piece for piece, _ in split.pre_tokenize_str(normal.normalize_str(text))]


def word_pieces(text: str) -> list[str]:
    """Normalise (composed form, lower case) and split a text as a word-end vocabulary does.

    Texts with characters newer than this Python are left to the tokenizers
    library, as Unicode versions differ in what they call a letter.
    """
    if text.isascii():
        return _LATIN_PIECES.findall(text.lower())
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        if _unassigned().search(text) and any(unicodedata.category(c) == "Cn" for c in set(text)):
            return _library_pieces()(text)
        # Letter by letter: lower() on a whole text would treat a final sigma differently.
        text = unicodedata.normalize("NFC", text)
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return _PIECES.findall(text)
    return _LATIN_PIECES.findall(text.lower())


class WordEncoder:
    """Encodes texts piece by piece, asking `encode_pieces` only for pieces not seen lately."""

    def __init__(self, special: dict[str, int], encode_pieces: Callable[[list[str]], list[bytes]],
                 limit: int = MEMORY_WORDS):
        self.encode_pieces, self.limit, self.known = encode_pieces, limit, {}
        self.special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self.any_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def pieces(self, text: str) -> list[str]:
        if self.any_special is None or "<|" not in text:
            return word_pieces(text)
        # A special token is held under its own string; pieces are in lower case and never hold both
        # letters and brackets, so the two cannot clash.
        return [p for part in self.any_special.split(text)
                for p in ([part] if part in self.special else word_pieces(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.limit or not self.known:
            self.known = dict(self.special)
        split = [self.pieces(t) for t in texts]
        missing = list(set().union(*split).difference(self.known))
        self.known.update(zip(missing, self.encode_pieces(missing), strict=True))
        find = self.known.__getitem__
        return [b"".join(map(find, pieces)) for pieces in split]


@functools.lru_cache(maxsize=2)
def library_word_encoder(path: str, limit: int = MEMORY_WORDS) -> WordEncoder:
    """Encoder for a word-end BPE file through the tokenizers library, one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Pieces come normalised and split, so only spaces are left to split at.
    tokenizer.normalizer = None
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    model, special = read_tokenizer(path)
    last = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
    last[[i for t, i in model["vocab"].items() if t.endswith(model["end_of_word_suffix"])]] = True

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        lines = [" ".join(pieces[i:i + 1000]) for i in range(0, len(pieces), 1000)]
        found = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.asarray(e.ids, dtype="<u4") for e in found])
        cuts = (np.flatnonzero(last[ids]) + 1) * 4  # each piece ends with the one token that closes it
        if len(cuts) != len(pieces):
            return [np.asarray(tokenizer.encode(p, add_special_tokens=False).ids, dtype="<u4").tobytes()
                    for p in pieces]
        data, cuts = ids.tobytes(), [0, *cuts.tolist()]
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    return WordEncoder(special, encode_pieces, limit)


def in_slices(texts, encode: Callable[[list[str]], list], characters: int = 2_000_000):
    """Apply `encode` to lists of texts of about so many characters, which bounds its memory."""
    held, size = [], 0
    for text in texts:
        held.append("" if text is None else text)
        size += len(held[-1])
        if size >= characters:
            yield from encode(held)
            held, size = [], 0
    if held:
        yield from encode(held)
