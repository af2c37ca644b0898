"""Pack tokenized examples into fixed-length training sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many tokens that bear
loss. Each task packs the examples of its own partition as they stream by: it keeps a
window of waiting examples and puts into the open sequence the one whose needs point
most in the direction of the room that is left (the dot-product heuristic for vector
bin packing). Nothing is shuffled or gathered, and memory holds one window.

An example is cut only where no whole one fits any more, so sequences come out full.
What remains at the end of a partition is dealt out as sequences whose lengths are
powers of two and need no padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparsegraph.sources.tables import read_table

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
#: Characters of white space in a row that ``tiktoken`` surely takes.
LONG_SPACE = 100_000
PIECES = (
    "start bigint, length bigint, ids binary, loss_tokens bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes to id from a byte-level BPE ``tokenizer.json`` (ids are in merge order).

    Such files write each byte as a printable character: itself where it is printable
    in Latin-1, else the next free code point from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    parsed = json.loads(tokenizer_json)
    special = {t["content"] for t in parsed["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}


_encoders: dict[str, Callable[[str], list[int]]] = {}


def encoder(name: str, tokenizer_json: str) -> Callable[[str], list[int]]:
    """The ids of a text, as the ``tokenizers`` library gives them by default; one encoder per Python process and vocabulary.

    ``tiktoken`` is several times as fast, but fails on very long white space, so texts with that go to the other library.
    """
    if name not in _encoders:
        special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=byte_ranks(tokenizer_json), special_tokens=special)
        slow = Tokenizer.from_str(tokenizer_json)

        def encode(text: str) -> list[int]:
            if len(text) > LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_SPACE:
                return slow.encode(text, add_special_tokens=False).ids
            return fast.encode(text, allowed_special="all")

        _encoders[name] = encode
    return _encoders[name]


@dataclass
class Limits:
    """Room of one sequence, and how many examples may wait for a place."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    window: int = 512

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens, self.window) < 1:
            raise ValueError("every limit must be 1 or more")


@dataclass
class _Packer:
    """The waiting examples of one task, and the sequences made from them."""

    limits: Limits
    first_id: int = 0
    made: int = 0
    waiting: list = field(default_factory=list)  # (row, ids, prompt length, next token to place)

    def __post_init__(self):
        self.room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        self.needs = np.zeros((self.limits.window, 3))

    def add(self, row: int, ids: np.ndarray, prompt: int) -> Iterator[tuple]:
        """Take an example; whole sequences' worth of it go out at once, the rest waits."""
        start, most = 0, min(self.limits.tokens, self.limits.loss_tokens)
        while len(ids) - start >= most and most == self.limits.tokens:
            yield from self._sequence([(row, ids, prompt, start, start + most)])
            start += most
        if start < len(ids):
            self._wait(row, ids, prompt, start)
            if len(self.waiting) == self.limits.window:
                yield from self._fill()

    def rest(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._fill()

    def _wait(self, row, ids, prompt, start):
        self.needs[len(self.waiting)] = len(ids) - start, 1, len(ids) - max(start, prompt)
        self.waiting.append((row, ids, prompt, start))

    def _fill(self) -> Iterator[tuple]:
        left, pieces = self.room.copy(), []
        while self.waiting and left[0] >= 1 and left[1] >= 1:
            needs = self.needs[: len(self.waiting)]
            match = np.where((needs <= left).all(axis=1), needs @ (left / self.room**2), -1.0)
            best = int(match.argmax())
            if match[best] < 0:
                best = int(needs[:, 0].argmax())
            row, ids, prompt, start = self.waiting[best]
            stop = min(len(ids), start + int(left[0]), max(start, prompt) + int(left[2]))
            if stop == start:  # only tokens with loss wait, and there is no room for them
                break
            self.waiting[best] = self.waiting[-1]
            self.needs[best] = needs[-1]
            self.waiting.pop()
            if stop < len(ids):
                self._wait(row, ids, prompt, stop)
            pieces.append((row, ids, prompt, start, stop))
            left -= stop - start, 1, max(0, stop - max(start, prompt))
        yield from self._sequence(pieces)

    def _sequence(self, pieces: list) -> Iterator[tuple]:
        """Number the pieces of one sequence; a short one is cut into powers of two."""
        total = sum(stop - start for *_, start, stop in pieces)
        size = self.limits.tokens if total == self.limits.tokens else 1 << (total.bit_length() - 1)
        offset = 0
        for row, ids, prompt, start, stop in pieces:
            while start < stop:
                end = min(stop, start + size - offset)
                loss = max(0, end - max(start, prompt))
                yield row, start, end - start, ids[start:end].tobytes(), loss, len(ids), self.first_id + self.made, offset
                offset, total, start = offset + end - start, total - (end - start), end
                if offset == size:
                    self.made, offset, size = self.made + 1, 0, 1 << max(0, total.bit_length() - 1)


def pack_examples(
    examples: DataFrame, tokenizer_file: str, text: str = "text", prompt: str | None = None, key: str = "doc_id",
    limits: Limits | None = None, end_id: int = END_ID,
) -> DataFrame:
    """Pieces of all ``examples`` as they lie in packed training sequences.

    Every text is encoded whole (a null counts as empty; strings that name special
    tokens become those) and ends with ``end_id``, so an empty text still makes one
    token. ``prompt`` may name a column whose text goes first and bears no loss, as in
    instruction data. Repeated rows are packed as often as they occur; other columns
    are ignored; an empty table gives no pieces.

    Returns one row per piece: ``key``, ``start`` (the example's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``loss_tokens``, ``doc_tokens``
    (of the whole example), ``sequence_id`` and ``offset`` in that sequence.
    """
    spark, limits = examples.sparkSession, limits or Limits()
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    name = os.path.abspath(tokenizer_file)
    rows = examples.select(F.col(key).alias("key"), F.col(text).alias("text"), (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    schema = f"`{key}` {examples.schema[key].dataType.simpleString()}, {PIECES}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(name, vocabulary.value)
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)
        out = []

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [key, "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            keys, key_type = batch.column("key"), batch.schema.field("key").type
            for i in range(batch.num_rows):
                before = encode(batch.column("prompt")[i].as_py() or "")
                ids = np.array([*before, *encode(batch.column("text")[i].as_py() or ""), end_id], "<u4")
                out.extend(packer.add(keys[i].as_py(), ids, len(before)))
                if len(out) >= 2000:
                    yield flushed()
        out.extend(packer.rest())
        if out:
            yield flushed()

    return rows.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row per piece, with
    the CRC-32 of its ids in place of the ids. The vocabulary defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_examples(read_table(spark, data_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
