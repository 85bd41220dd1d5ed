"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one BPE encoding, and dropping the last token
of an encoding leaves the encoding of a shorter prefix. So one number per byte is enough:
the last token of the prefix that ends there. The token is the one that may follow the
last token of the prefix before it. Walking back from the end gives the ids, appending
bytes only adds entries, and after an edit only the pieces around it are worked out anew.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match of :data:`PATTERN` that ends this many characters before the end of the text
#: stays as it is whatever is appended (``'l`` may still become ``'ll``).
SETTLED = 2
#: Entries of each memo table, beyond which it takes no more; they only save time. The most
#: frequent ones come early.
MEMO = 1 << 18


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Encoder(dict):
    """Encodes texts by a vocabulary of ranked byte strings, as training makes it: it has
    every single byte, and a token ranks after the two that it joins.

    As a dict it remembers the ids of pieces, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranked: bytes, pattern: str = PATTERN):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranked.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.pattern = regex.compile(pattern)
        self._follows: dict[int, bool] = {}
        self._splits: dict[int, tuple[int, int]] = {}

    def split(self, token: int) -> tuple[int, int]:
        """The two tokens whose joining makes ``token``; for a single byte, itself twice."""
        found = self._splits.get(token)
        if found is None:
            data, found = self.tokens[token], (token, token)
            for i in range(1, len(data)):
                left, right = self.ranks.get(data[:i]), self.ranks.get(data[i:])
                if left is not None and right is not None and max(left, right) < token and self.follows(left, right, token):
                    found = left, right
                    break
            self._splits[token] = found
        return found

    def follows(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether ``right`` may stand after ``left``, if only joins ranked under ``before``
        are made. Goes back in time along the boundary, undoing the younger of its two
        neighbours: nowhere may joining both have been due before what did happen."""
        key = left << 32 | right if before == math.inf else None
        known = self._follows.get(key)
        if known is None:
            ranks, tokens = self.ranks, self.tokens
            until_left = until_right = before
            known = True
            while True:
                joined = ranks.get(tokens[left] + tokens[right], math.inf)
                if joined < until_left and joined < before and joined <= until_right:
                    known = False
                    break
                made_left = left if len(tokens[left]) > 1 else -1
                made_right = right if len(tokens[right]) > 1 else -1
                if made_left == made_right == -1:
                    break
                if made_left > made_right:
                    until_left, left = left, self.split(left)[1]
                else:
                    until_right, right = right, self.split(right)[0]
            if key is not None and len(self._follows) < MEMO:
                self._follows[key] = known
        return known

    def last_tokens(self, data: bytes, known: Sequence[int] = ()) -> list[int]:
        """The last token of each non-empty prefix of ``data``. ``known`` holds the
        answers for its first prefixes, so that appending costs only the new bytes."""
        last, rank, memo = list(known), self.ranks.get, self._follows.get
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = rank(data[start:end])
                if token is None:
                    continue
                if start:
                    valid = memo(last[start - 1] << 32 | token)
                    if valid is None:
                        valid = self.follows(last[start - 1], token)
                else:
                    valid = end == 1 or self.split(token)[0] != token
                if valid:
                    last.append(token)
                    break
        return last

    def ids(self, piece: bytes, last: Sequence[int]) -> list[int]:
        """The ids of a piece, from its table of last tokens. A piece that is itself in
        the vocabulary is one token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        found, end = [], len(piece)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        known = self.ranks.get(data)
        found = [known] if known is not None else self.ids(data, self.last_tokens(data))
        packed = np.array(found, "<u4").tobytes()
        if len(self) < MEMO and len(piece) < 100:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """All ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class EditedText:
    """A text whose ids are kept up to date while it is appended to and edited.

    Only pieces near the change are encoded again: those before it are settled, and from
    the first later piece that starts where one started before, all is as it was.
    """

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.pieces: list[tuple[int, str, list[int]]] = []
        self.append(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> int:
        """Puts ``new`` in the place of ``text[start:stop]``; returns how many pieces were
        looked at again."""
        old, grown = self.pieces, len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        kept = [p for p in old if p[0] + len(p[1]) + SETTLED <= start]
        position = kept[-1][0] + len(kept[-1][1]) if kept else 0
        by_start = {p[0]: i for i, p in enumerate(old)}
        fresh, looked_at = [], 0
        for match in self.encoder.pattern.finditer(self.text, position):
            at, piece = match.start(), match.group()
            before = by_start.get(at - grown)
            if before is not None and at - grown >= stop:
                fresh += [(p[0] + grown, *p[1:]) for p in old[before:]]
                break
            data, known = piece.encode(), []
            if at in by_start and at <= start:
                _, was, table = old[by_start[at]]
                known = table[:len(os.path.commonprefix([was.encode(), data]))]
            fresh.append((at, piece, self.encoder.last_tokens(data, known)))
            looked_at += 1
        self.pieces = kept + fresh
        return looked_at

    def ids(self) -> list[int]:
        return [i for _, piece, last in self.pieces for i in self.encoder.ids(piece.encode(), last)]


@lru_cache(maxsize=2)
def encoder(ranked: bytes, pattern: str = PATTERN) -> Encoder:
    """One encoder per Python worker, kept between its tasks."""
    return Encoder(ranked, pattern)


def _read(vocabulary: str | None) -> bytes:
    with open(vocabulary or default_vocabulary(), "rb") as file:
        return file.read()


def encode(text: Column, vocabulary: str | None = None, pattern: str = PATTERN) -> Column:
    """The ids of whole texts as binary: little-endian unsigned 32-bit integers.

    ``vocabulary`` is a file of base64 tokens and ranks; it is read on the driver. Null
    and empty texts give no ids; special tokens are not looked for.
    """
    ranked = _read(vocabulary)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoder(ranked, pattern)
        for batch in batches:
            yield pd.Series([coder.encode(x) if isinstance(x, str) else b"" for x in batch], dtype=object)

    return F.pandas_udf(apply, "binary")(text)


def decode(ids: Column, vocabulary: str | None = None) -> Column:
    """The bytes that packed ids stand for (null ids: no bytes)."""
    ranked = _read(vocabulary)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = encoder(ranked)
        for batch in batches:
            yield pd.Series([coder.decode(x) if x is not None else b"" for x in batch], dtype=object)

    return F.pandas_udf(apply, "binary")(ids)


def n_ids(ids: Column) -> Column:
    """The number of ids in a packed binary column."""
    return F.floor(F.octet_length(ids) / 4).cast("long")
