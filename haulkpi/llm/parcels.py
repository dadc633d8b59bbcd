"""Shuffle columns of small integers to shards as compressed multi-row chunks.

Shuffling an n-gram as a Spark row costs about twenty bytes. Packing it into a chunk reduces that to
three or four: rows are sorted, the leading columns are delta-encoded, and each byte plane of a
column is compressed separately.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PARCEL_SCHEMA = "shard int, kind int, payload array<array<binary>>"

_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int32(),
        "payload": pa.list_(pa.list_(pa.binary())),
    }
)
_SORTED_COLUMNS = 2

Columns = Sequence[np.ndarray]


def pack_by_shard(kind: int, shards: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Pack rows into one compressed chunk per target shard. Requires at least two columns."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    # Short matches in this data are coincidental and cost more to encode than they save.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=8)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    chunks = []
    for shard, (start, end) in enumerate(
        pairwise([0, *np.cumsum(np.bincount(shards))])
    ):
        if start < end:
            shard_cols = [
                column[order[start:end]].astype(np.int64) for column in columns
            ]
            payload = [
                list(map(compressor.compress, _split_byte_planes(col)))
                for col in _delta_encode(shard_cols)
            ]
            chunks.append({"shard": shard, "kind": kind, "payload": payload})
    return pa.RecordBatch.from_pylist(chunks, _ARROW_SCHEMA)


def shuffle_by_shard(
    chunks: DataFrame, num_partitions: int, partition_col: str = "shard"
) -> DataFrame:
    """Colocate each shard's chunks and sort them by kind, as ``unpack_by_shard`` requires."""
    return chunks.repartitionById(num_partitions, partition_col).sortWithinPartitions(
        "shard", "kind"
    )


def unpack_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, Iterator[Columns]]]:
    """Yield each shard and kind in the shuffled input, with each chunk's lazily decoded columns."""
    chunks = (
        (shard, kind, payload)
        for batch in batches
        for shard, kind, payload in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["payload"]
        )
    )
    for (shard, kind), group in groupby(chunks, itemgetter(0, 1)):
        yield shard, kind, (_decode_payload(payload.as_py()) for _, _, payload in group)


def _delta_encode(columns: Columns) -> Iterator[np.ndarray]:
    """Sort rows and delta-encode each leading column where the preceding columns are unchanged."""
    order = np.lexsort(columns[:_SORTED_COLUMNS][::-1])
    same_prefix = np.arange(len(order)) > 0
    for idx, column in enumerate(columns):
        column = column[order]
        if idx < _SORTED_COLUMNS:
            column = np.where(same_prefix, np.diff(column, prepend=0), column)
            same_prefix = same_prefix & (column == 0)
        yield column


def _split_byte_planes(column: np.ndarray) -> list[bytes]:
    """Split a column into little-endian byte planes, up to the width of its widest value."""
    width = max((int(column.view(np.uint64).max()).bit_length() + 7) // 8, 1)
    byte_matrix = column.astype("<i8").view(np.uint8).reshape(-1, 8)
    return [byte_matrix[:, byte].tobytes() for byte in range(width)]


def _decode_payload(payload: list[list[bytes]]) -> Columns:
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    for compressed in payload:
        planes = [
            np.frombuffer(decompressor.decompress(plane), np.uint8)
            for plane in compressed
        ]
        columns.append(
            sum(plane.astype(np.int64) << 8 * byte for byte, plane in enumerate(planes))
        )
    row_indices = np.arange(len(columns[0]))
    same_prefix = row_indices > 0
    for idx, deltas in enumerate(columns[:_SORTED_COLUMNS]):
        sums = np.cumsum(deltas)
        columns[idx] = (
            sums - (sums - deltas)[np.maximum.accumulate(row_indices * ~same_prefix)]
        )
        same_prefix = same_prefix & (deltas == 0)
    return columns
