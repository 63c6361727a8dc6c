"""What the document operators share: reading the table, tokenizer files and Arrow blocks of bounded size."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardfolio.sources.tables import read_table

BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 1 << 16
#: For jobs on whole texts: few reach a task at once, which bounds what it holds on both sides.
FEW_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if the table has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of the documents table in ``folder``."""
    return texts_of(read_table(spark, folder, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: What a Python worker keeps from one task to the next: one object, and what it was made for.
_kept: dict = {}


def release_memory() -> None:
    """Give back to the system what Arrow and the C library hold in reserve of memory that this process has freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it, and needs to be asked
    if trim:
        trim(0)


def kept_between_tasks(purpose: object, make: Callable[[], object]) -> object:
    """The object that this worker made for ``purpose`` in an earlier task, or a new one; it takes the place of any other."""
    if purpose not in _kept:
        drop_kept()
        _kept[purpose] = make()
        release_memory()
    return _kept[purpose]


def drop_kept() -> None:
    """Free what earlier tasks of other operators kept, before work that needs much memory itself."""
    if _kept:
        _kept.clear()
        release_memory()


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into blocks with about ``max_bytes`` of text and at most BLOCK_ROWS rows.

    A longer text is a block of its own.  After the last one, memory held in reserve goes back to the system, as the process
    waits for tasks of other kinds.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(size, dtype=np.int64) - size) // max_bytes
        block += np.arange(len(size)) // BLOCK_ROWS * (block.max(initial=0) + 1)
        for start, stop in spans_of_runs(block):
            yield batch.slice(start, stop - start)
    release_memory()


def spans_of_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal neighbours."""
    if len(values):
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])


def starts(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs of the given lengths, with the total at the end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_runs(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``picks`` of a ragged array; gives the values and each run's length."""
    lengths = (offsets[1:] - offsets[:-1])[picks]
    out = starts(lengths)
    return values[np.repeat(offsets[picks] - out[:-1], lengths) + np.arange(out[-1])], lengths
