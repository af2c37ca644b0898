"""Add up large arrays of numbers over all tasks, in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = "block int, part bigint, numbers binary"
#: Numbers in a block.
BLOCK = 1 << 16


def packed(numbers: np.ndarray) -> bytes:
    """A block as bytes, compressed: most counts are small."""
    return pa.compress(numbers.astype("<i4", copy=False).tobytes(), codec="zstd", asbytes=True)


def unpacked(numbers: pa.Scalar | bytes, size: int = BLOCK) -> np.ndarray:
    """The numbers of a full block."""
    data = numbers.as_buffer() if isinstance(numbers, pa.Scalar) else numbers
    return np.frombuffer(pa.decompress(data, decompressed_size=4 * size, codec="zstd"), "<i4")


def block_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's array of 32-bit integers as rows of ``BLOCKS``; blocks of zeros are left out."""
    part = TaskContext.get().partitionId()
    flat = total.astype("<i4", copy=False).ravel()
    if len(flat) % BLOCK:
        raise ValueError(f"the array must be a multiple of {BLOCK} numbers long")
    for start in range(0, len(flat), BLOCK):
        numbers = flat[start : start + BLOCK]
        if numbers.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([start // BLOCK], pa.int32()), pa.array([part], pa.int64()), pa.array([packed(numbers)], pa.binary())],
                ["block", "part", "numbers"],
            )


def _add(table: pa.Table) -> pa.Table:
    total = 0
    for numbers in table["numbers"]:
        total = total + unpacked(numbers).astype(np.int64)
    total = np.clip(total, -(2**31), 2**31 - 1)
    return pa.table({"block": table["block"][:1], "part": pa.array([table["part"][0].as_py() // 32], pa.int64()), "numbers": pa.array([packed(total)], pa.binary())})


def add_blocks(rows: DataFrame) -> DataFrame:
    """One row per block with the sums over all parts, added in two steps so that no task
    gets the blocks of all parts. Sums stop at the limits of 32 bits."""
    some = rows.groupBy("block", F.floor(F.col("part") / 32)).applyInArrow(_add, BLOCKS)
    return some.groupBy("block").applyInArrow(_add, BLOCKS)


def gathered(rows: DataFrame, size: int, kind: type = np.int32, block: int = BLOCK) -> np.ndarray:
    """The array that rows of ``BLOCKS`` make up, ``size`` numbers long whatever the data.

    Blocks hold 32-bit integers as ``add_blocks`` returns them, or plain numbers of another ``kind``.
    """
    total = np.zeros(size, kind)
    for r in rows.select("block", "numbers").toLocalIterator():
        data = bytes(r["numbers"])
        numbers = unpacked(data) if kind == np.int32 else np.frombuffer(data, kind)
        total[r["block"] * block : r["block"] * block + len(numbers)] = numbers
    return total
