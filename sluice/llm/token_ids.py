"""Token ids of whole texts from a tokenizer file, as little-endian bytes.

A byte-level tokenizer splits a text before it merges, and always between a word
and a single space or line break that follows it. Such pieces recur, so each
worker keeps the ids of the pieces it has met and asks the tokenizer only for new
ones, many at a time. Texts with other white space, and tokenizers of another
kind, are encoded whole. The ids are the same either way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Characters and ids, in bytes, of the pieces that one worker remembers.
MAX_KNOWN_BYTES = 96_000_000
# What a remembered piece takes besides, in bytes.
PIECE_BYTES = 150


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bytes_of_ids(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer.

    Its vocabulary writes printable bytes as themselves and the others, in order, as the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte = {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        out[number] = bytes(byte[c] for c in token)
    return out


# How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def by_rank(tokenizer_json: str):
    """A byte-level tokenizer as a ranked vocabulary, which encodes several times faster.

    None if its ids are not numbered in the order of its merges. Runs of thousands of white
    spaces are beyond it.
    """
    import tiktoken

    settings = json.loads(tokenizer_json)
    vocabulary, merges = settings["model"]["vocab"], settings["model"]["merges"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if any(x >= y for x, y in pairwise(merged)):
        return None
    special = {t["id"] for t in settings.get("added_tokens", [])}
    ranks = {token: i for i, token in enumerate(bytes_of_ids(tokenizer_json)) if i not in special}
    return tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Encodes texts with one tokenizer; ``encode`` gives four bytes for each id.

    With ``plain``, the names of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        settings = json.loads(tokenizer_json)
        split = settings.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not settings.get("normalizer"))
        self.line_break = self.whole("\n") if self.by_piece else b""
        self.by_piece = self.by_piece and len(self.line_break) == 4
        self.ranked = by_rank(tokenizer_json) if self.by_piece else None
        self.special = [] if plain else [t["content"] for t in settings.get("added_tokens", [])]
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not yet known in one text, with a line break before each."""
        if self.known_bytes > MAX_KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = list(pieces.difference(self.known))
        if not new:
            return
        text = "".join(p if p[0] == "\n" else "\n " + p for p in new)
        if self.ranked and not any(s in text for s in self.special):
            ids = np.array(self.ranked.encode_ordinary(text), "<u4")
        else:
            ids = np.frombuffer(self.whole(text), "<u4")
        starts = np.flatnonzero(ids == np.frombuffer(self.line_break, "<u4")[0])
        ends = np.append(starts[1:], len(ids)) * 4
        raw = ids.tobytes()
        for piece, start, end in zip(new, (starts * 4).tolist(), ends.tolist(), strict=True):
            self.known[piece] = raw[start if piece[0] == "\n" else start + 4:end]
        self.known_bytes += len(text) + len(raw) + PIECE_BYTES * len(new)

    def pieces(self, text: str) -> list[str] | None:
        """The text cut before single spaces and line breaks; None if it has other white space."""
        parts = ("\n" + text).replace("\n", " \n").split(" ")[1:]
        other = len(text) - len("".join(text.split())) - (len(parts) - 1)
        if other or "" in parts or "\n" in parts:
            return None
        return parts

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, null as the empty text."""
        texts = [t or "" for t in texts]
        if not self.by_piece:
            return [self.whole(t) for t in texts]
        out = []
        for first in range(0, len(texts), 256):
            batch = texts[first:first + 256]
            cut = [self.pieces(t) for t in batch]
            self.learn(set().union(*filter(None, cut)))
            for text, parts in zip(batch, cut, strict=True):
                # The first piece has a line break before it that the text has not.
                out.append(self.whole(text) if parts is None else b"".join(map(self.known.__getitem__, parts))[4:])
        return out


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, plain: bool = False) -> Encoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    return Encoder(tokenizer_json, plain)


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, which tasks get with their code."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()
