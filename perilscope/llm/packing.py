"""Packing of tokenised documents into sequences of fixed length, by best fit in rounds.

Every partition first packs its own documents.  Sequences that are nearly full are done;
the rest become items of the next round, in which fewer tasks each merge the open
sequences of several.  Only piece sizes and checksums travel, never token ids.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.lake import Lake
from perilscope.llm.tokens import by_bytes, encoder_for, tokenizer_path
from perilscope.sources.inputs import read_input

#: Open sequences that one task merges: so many in the first round, FAN_IN times as many in each
#: later one, and never more than MOST.
FIRST, FAN_IN, MOST = 2_000, 8, 200_000

PIECE = pa.struct(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
)
SEQUENCES = (
    "pieces array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>,"
    " tokens int"
)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions of ``sizes``: largest first, each into the bin that it fills best."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    free = 0  # bit s is set if a bin has s tokens free
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            b = open_bins[space].pop()
            if not open_bins[space]:
                free ^= 1 << space
        else:
            space, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if space > size:
            open_bins[space - size].append(b)
            free |= 1 << (space - size)
    return bins


def pack_items(pieces: pa.Array, bounds: np.ndarray, capacity: int) -> Iterator[pa.RecordBatch]:
    """Packs items, each the ``pieces`` between two bounds, and gives every bin as a row."""
    if len(bounds) < 2:
        return
    sizes = np.add.reduceat(pieces.field("length").to_numpy(), bounds[:-1]).tolist()
    bins = best_fit(sizes, capacity)
    for k in range(0, len(bins), 10_000):
        part = bins[k : k + 10_000]
        members = [np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in items]) for items in part]
        tokens = np.array([sum(sizes[i] for i in items) for items in part])
        ends = np.cumsum([0, *map(len, members)])
        placed = pieces.take(pa.array(np.concatenate(members)))
        lengths = placed.field("length").to_numpy()
        offsets = np.cumsum(lengths) - lengths - np.repeat(np.cumsum(tokens) - tokens, np.diff(ends))
        fields = [placed.field(f.name) for f in PIECE] + [pa.array(offsets)]
        rows = pa.StructArray.from_arrays(fields, [f.name for f in PIECE] + ["offset"])
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pa.array(tokens, pa.int32())],
            ["pieces", "tokens"],
        )


def pack(docs: DataFrame, path: str, lake: Lake, capacity: int = 4096, end_id: int = 1, slack: int = 4) -> DataFrame:
    """Every document's tokens and an end token, packed into sequences of ``capacity`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Only documents longer than a sequence are cut, into full pieces and a rest.  A null or
    empty text is the end token alone.  A sequence with ``slack`` or fewer tokens free is
    nearly full and takes no further part.  Repeated rows are packed each.  The rounds are
    stored in ``lake``, so a lost executor costs its own tasks only.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, columns = encoder_for(path), ([], [], [], [], [])
        for ids, texts in by_bytes(batches):
            for doc, data in zip(ids, encoder.encode(texts)):
                data += end
                for n, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    for column, value in zip(columns, (doc, n, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(value)
        pieces = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE)], fields=list(PIECE))
        yield from pack_items(pieces, np.arange(len(pieces) + 1), capacity)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch.column(0) for batch in batches if len(batch)]
        if rows:
            items = pa.concat_arrays(rows)
            bounds = np.cumsum([0, *items.value_lengths().to_pylist()])
            yield from pack_items(items.flatten(), bounds, capacity)

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, SEQUENCES)
    is_full = F.col("tokens") >= capacity - slack
    full, share, last, n = [], FIRST, math.inf, 0
    while True:
        packed = lake.replace(rows, "packing", f"round_{n}")
        left = packed.where(~is_full)
        count = left.count()
        # One task has seen all that is open, or a round at full width gained nothing.
        if (n and tasks == 1) or count == 0 or (share == MOST and count > 0.99 * last):
            full.append(packed)
            break
        full.append(packed.where(is_full))
        tasks, last, n = math.ceil(count / share), count, n + 1
        rows = left.repartition(tasks).mapInArrow(merge, SEQUENCES)
        share = min(share * FAN_IN, MOST)
    return (
        reduce(DataFrame.unionAll, full)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode("pieces").alias("p"))
        .select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = read_input(spark, folder, "documents")
    return pack(docs, tokenizer_path(), Lake.fresh(spark, "packing"))
