"""Tokenised corpora as binary files.

A folder holds ``data``, files of whole texts in the order of their ids, and ``blocks``, a
table of where each block of a file lies. A file starts with the table of frequencies that
all its blocks share; with it, each block can be read on its own.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterworks.llm.rans import Coder, quantised
from meterworks.llm.storage import create, open_at

#: A block, and a file, ends with the text that brings it to so many tokens.
BLOCK, FILE = 1 << 18, 1 << 23
#: Entries of the memo of words, beyond which it starts afresh; it only saves time.
MEMO = 1 << 20
#: Characters that the tokenizer changes one by one, if at all: visible ASCII and Latin letters
#: but the dotted capital I, which becomes two characters.
_LATIN = re.compile("[\x21-\x7E\u00C0-\u012F\u0131-\u024F]+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """A tokenizer that lowers case, drops white space and marks word ends with ``</w>``, so
    that words can be encoded apart from each other. It remembers their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.known: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # in a text, their names are ordinary text
        self.pieces = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Remembers the ids of words. A word with digits or marks is the sequence of its
        pieces, which are words too and mostly known. New ones are encoded together, as each
        ends with the only token that can end a word. Rare scripts go to the tokenizer word by word."""
        fresh, composed, others = set(), [], []
        for word in words:
            text = word.decode()
            if text.isalpha():
                fresh.add(word)
            elif _LATIN.fullmatch(text):
                pieces = [x.encode() for x in self.pieces.findall(text)]
                fresh.update(pieces)
                composed.append((word, pieces))
            else:
                others.append(word)
        plain = list(fresh.difference(self.known))
        if plain:
            ids, = self._ids([b"\n".join(plain).decode()])
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(plain) and ends[-1] == len(ids):
                data, start = ids.tobytes(), 0
                for word, end in zip(plain, (4 * ends).tolist()):
                    self.known[word] = data[start:end]
                    start = end
            else:
                others += plain
        if others:
            self.known.update(zip(others, [x.tobytes() for x in self._ids([word.decode() for word in others])]))
        for word, pieces in composed:
            self.known[word] = b"".join([self.known[x] for x in pieces])

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The ids of a text and the id that ends it; null counts as the empty text."""
        words = text.encode().lower().split() if isinstance(text, str) else []  # of A-Z only; the tokenizer lowers all
        if len(self.known) > MEMO:
            self.known.clear()
        unknown = set(words).difference(self.known)
        if unknown:
            self.learn(unknown)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)) + struct.pack("<I", end), "<u4")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _table(frequencies: np.ndarray) -> bytes:
    """The start of a file: the length of the table, and the table compressed."""
    data = zlib.compress(frequencies.astype("<u4").tobytes())
    return struct.pack("<I", len(data)) + data


@lru_cache(maxsize=4)
def _coder_of(path: str) -> Coder:
    with open_at(path) as file:
        length, = struct.unpack("<I", file.read_at(4, 0))
        return Coder(np.frombuffer(zlib.decompress(file.read_at(length, 4)), "<u4").astype(np.int64))


def _packed(ids: list, texts: list[np.ndarray], coder: Coder) -> bytes:
    """A block: number of texts, their ids and whether they have one, lengths, tokens."""
    known = np.array([not pd.isna(i) for i in ids], np.uint8)
    numbers = np.array([0 if pd.isna(i) else int(i) for i in ids], "<i8")
    lengths = np.array(list(map(len, texts)), "<u4")
    return struct.pack("<I", len(ids)) + numbers.tobytes() + known.tobytes() + lengths.tobytes() + coder.encode(np.concatenate(texts))


def _unpacked(block: bytes, coder: Coder) -> tuple[list, np.ndarray, np.ndarray]:
    n, = struct.unpack_from("<I", block)
    numbers, known = np.frombuffer(block, "<i8", n, 4), np.frombuffer(block, np.uint8, n, 4 + 8 * n)
    return [int(i) if k else None for i, k in zip(numbers, known)], np.frombuffer(block, "<u4", n, 4 + 9 * n), coder.decode(block[4 + 13 * n:])


def write(df: DataFrame, folder: str, id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end: int = 1) -> None:
    """Tokenises texts, ends each with the id ``end`` and writes them to a new shared folder
    in ascending order of their integer ids, rows without one first. Null texts are empty;
    rows with equal ids follow each other in a repeatable order."""
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def save_file(part: int, ids: list, held: list[np.ndarray]) -> pd.DataFrame:
        """Writes one file and returns a row for each of its blocks."""
        frequencies = quantised(np.bincount(np.concatenate(held)))
        coder, (path, file), rows = Coder(frequencies), create(f"{folder}/data", ".tokens"), []
        with file:
            head = _table(frequencies)
            file.write(head)
            at, first, n = len(head), 0, 0
            for i, tokens in enumerate(held):
                n += len(tokens)
                if n >= BLOCK or i == len(held) - 1:
                    block = _packed(ids[first:i + 1], held[first:i + 1], coder)
                    file.write(block)
                    rows.append((part, path, at, len(block), n))
                    at, first, n = at + len(block), i + 1, 0
        return pd.DataFrame(rows, columns=["part", "path", "at", "bytes", "tokens"])

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, ids, held, n, files, part = _tokenizer(definition), [], [], 0, 0, None
        for batch in batches:
            for part, i, text in zip(batch["part"], batch["id"], batch["text"]):
                ids.append(i)
                held.append(words.encode(text, end))
                n += len(held[-1])
                if n >= FILE:
                    yield save_file(part, ids, held).assign(file=files)
                    ids, held, n, files = [], [], 0, files + 1
        if ids:
            yield save_file(part, ids, held).assign(file=files)

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text").asc(), F.col("text").asc()]
    ordered = texts.repartitionByRange(*order[:2]).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    ordered = ordered.withColumn("id", F.col("id").cast("decimal(19,0)"))  # keeps nulls and all digits in pandas
    ordered.mapInPandas(save, "part int, path string, at long, bytes long, tokens long, file int").write.parquet(f"{folder}/blocks")


def read(spark: SparkSession, folder: str, id: str = "doc_id") -> DataFrame:
    """``(<id>, start, ids)`` of every text: the tokens of the corpus before it, and its own as
    little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    files = blocks.groupBy("part").agg(F.sum("tokens").alias("n"))  # one row for each writing task
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("file", "at")) - F.col("tokens")
    placed = blocks.withColumn("within", within).join(before, "part").select("path", "at", "bytes", (F.col("before") + F.col("within")).alias("start"))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, at, size, start in zip(batch["path"], batch["at"], batch["bytes"], batch["start"]):
                with open_at(path) as file:
                    ids, lengths, tokens = _unpacked(file.read_at(int(size), int(at)), _coder_of(path))
                ends = np.cumsum(lengths, dtype=np.int64)
                texts = [tokens[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, lengths)]
                yield pd.DataFrame({"id": pd.array(ids, "Int64"), "start": start + ends - lengths, "ids": texts})

    return placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "at").mapInPandas(load, "id long, start long, ids binary").withColumnRenamed("id", id)
