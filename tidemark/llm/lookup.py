"""Lookups of what all documents hold, for texts that stay together in chunks.

Documents are cut into chunks of a few megabytes, which are stored. Every chunk sends what it asks, packed, to bins by
key; a bin sees all chunks' questions about its keys and answers each of them; the chunk's documents
meet the answers and are finished together. So the corpus is never held by one task, and nothing is
broadcast: a bin gets a fixed share of the keys, and there are more bins when
``spark.sql.shuffle.partitions`` is set higher.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored


def pack(*arrays: np.ndarray | bytes) -> bytes:
    """Arrays or bytes as one compressed value."""
    parts = [a if isinstance(a, bytes) else a.tobytes() for a in arrays]
    sizes = np.array([len(parts), *map(len, parts)], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=1).compress(b"".join([sizes, *parts]))


def unpack(value: bytes) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(value)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    ends = 8 * (n + 1) + np.cumsum(np.frombuffer(data, np.int64, n, 8))
    return [data[a:b] for a, b in zip([8 * (n + 1), *ends], ends)]


def pack_keys(keys: np.ndarray) -> bytes:
    """Ordered 64-bit keys as their differences, byte by byte: the upper bytes are mostly zero and compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def bins_of(keys: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each uniformly distributed 64-bit key, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)


def pack_rows(rows: pa.Table) -> bytes:
    """Rows as one compressed value; their order and types are kept."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=4))) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_buffer()).read_all()


def chunks_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.Table]]:
    """Number and rows of each chunk of a partition; a chunk is full at ``size`` bytes of ``text``."""
    number, held, filled = TaskContext.get().partitionId() << 33, [], 0
    for batch in batches:
        start = 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), 1):
            filled += n
            if filled >= size:
                yield number, pa.Table.from_batches([*held, batch.slice(start, i - start)])
                number, held, filled, start = number + 1, [], 0, i
        held.append(batch.slice(start))
    if sum(map(len, held)):
        yield number, pa.Table.from_batches(held)


ASKED = "chunk long, bin int, value binary"


def stored_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Chunks of ``df`` as stored rows (chunk, rows); they stay the same however Spark splits files later."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in chunks_of(batches, chunk_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([pack_rows(rows)], pa.binary())], ["chunk", "rows"])

    return stored(df.mapInArrow(cut, "chunk long, rows binary"), "chunks")


def questions(number: int, values: list[bytes | None]) -> pa.Table:
    """One row for each bin that a chunk asks."""
    found = [(b, v) for b, v in enumerate(values) if v is not None]
    return pa.table({"chunk": pa.array([number] * len(found), pa.int64()), "bin": pa.array([b for b, _ in found], pa.int32()),
                     "value": pa.array([v for _, v in found], pa.binary())})


def ask_bins(chunks: DataFrame, ask: Callable, bins: int) -> DataFrame:
    """What ``ask(rows, bins)`` wants to know for each chunk: chunk, bin and value."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch["chunk"].to_pylist(), batch["rows"]):
                yield from questions(number, ask(unpack_rows(rows), bins)).to_batches()

    return chunks.mapInArrow(send, ASKED)


def answered(asked: DataFrame, answer: Callable, sums: int = 0) -> DataFrame:
    """A value for each question, worked out by ``answer`` for all questions of a bin together, and stored."""

    def reply(asked: pa.Table) -> pa.Table:
        values, numbers = answer(asked["value"].to_pylist())
        once = np.arange(len(values)) == 0
        return pa.table({"chunk": asked["chunk"], "bin": asked["bin"], "value": pa.array(values, pa.binary())}
                        | {f"sum{i}": pa.array(np.where(once, n, 0), pa.int64()) for i, n in enumerate(numbers)})

    return stored(asked.groupBy("bin").applyInArrow(reply, ", ".join([ASKED, *(f"sum{i} long" for i in range(sums))])), "answers")


def with_answers(chunks: DataFrame, answers: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``run(number, rows, answers by bin)`` gives a table of ``schema`` for each chunk."""

    def complete(chunk: pa.Table, found: pa.Table) -> pa.Table:
        return run(chunk["chunk"][0].as_py(), unpack_rows(chunk["rows"][0]), dict(zip(found["bin"].to_pylist(), found["value"].to_pylist())))

    return chunks.groupBy("chunk").cogroup(answers.select("chunk", "bin", "value").groupBy("chunk")).applyInArrow(complete, schema)


def bins_for(df: DataFrame, bins_per_partition: int) -> int:
    return bins_per_partition * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def look_up(df: DataFrame, ask: Callable, answer: Callable, finish: Callable, schema: str,
            sums: int = 0, chunk_bytes: int = 8_000_000, bins_per_partition: int = 4) -> DataFrame:
    """Finish every row of ``df`` with what the bins answer.

    ``df`` has a binary column ``text``. It is read once: every chunk is stored as one row, so what is asked and
    what is finished are the same rows in the same order. For a chunk,
    ``ask(rows, bins)`` gives a packed value for each bin, or None. For a bin, ``answer(values)`` gives as many packed values and ``sums`` numbers,
    which are summed over all bins. ``finish(rows, bins, answers, totals)`` turns the chunk's rows, a dict
    of its answers by bin and the summed numbers into a table of ``schema``.
    """
    bins = bins_for(df, bins_per_partition)
    chunks = stored_chunks(df, chunk_bytes)
    answers = answered(ask_bins(chunks, ask, bins), answer, sums)
    totals = [n or 0 for n in answers.agg(*(F.sum(f"sum{i}") for i in range(sums))).first()] if sums else []
    return with_answers(chunks, answers, lambda _, rows, found: finish(rows, bins, found, totals), schema)
