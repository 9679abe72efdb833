"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of sequence buffers open (Csirik and Johnson, 2001) and assigns documents by best
fit. If a document fits in none and the buffer limit is reached, the fullest is emitted. Sequences still underfilled
at the end of a partition are merged with those of neighbouring partitions; only these are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.llm.columns import doc_id, readable
from stationflow.llm.encoding import ID_BYTES, TokenEncoder
from stationflow.sources.scratch import materialize

_PARTITIONS_PER_MERGE = 16
_ROWS_PER_BATCH = 1024
# A sequence id holds the task id in its high bits and a per-task counter in this many low bits.
_SEQUENCE_BITS = 32
_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "padding",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes | memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES


@dataclass
class _SequenceBuffer:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def take(self, piece: _Piece) -> _Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        n_ids = min(piece.length, self.room)
        # Copy to bytes because PyArrow never frees a memoryview that it has converted.
        self.pieces.append(piece._replace(ids=bytes(piece.ids[: n_ids * ID_BYTES])))
        self.room -= n_ids
        return piece._replace(
            start=piece.start + n_ids, ids=piece.ids[n_ids * ID_BYTES :]
        )


def _pack_best_fit(
    pieces: Iterable[_Piece], capacity: int, n_open: int, max_padding: int
) -> Iterator[_SequenceBuffer]:
    """Pack pieces by best fit. Only buffers still open at the end of the input can exceed ``max_padding``."""
    free_space = attrgetter("room")
    open_buffers: list[_SequenceBuffer] = []
    for piece in pieces:
        while piece.length:
            best_index = bisect_left(open_buffers, piece.length, key=free_space)
            if best_index < len(open_buffers):
                buffer = open_buffers.pop(best_index)
            elif piece.length >= capacity or len(open_buffers) < n_open:
                buffer = _SequenceBuffer(capacity)
            else:
                buffer = open_buffers.pop(0)
                if buffer.room <= max_padding:
                    yield buffer
                    continue
            piece = buffer.take(piece)
            if buffer.room:
                insort(open_buffers, buffer, key=free_space)
            else:
                yield buffer
    yield from open_buffers


def _to_record_batches(
    buffers: Iterable[_SequenceBuffer], task_id: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, buffer in enumerate(buffers, task_id << _SEQUENCE_BITS):
            offset = 0
            for piece in buffer.pieces:
                placement = sequence_id, offset, buffer.room
                yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, *placement, piece.ids
                offset += piece.length

    rows = iter_rows()
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=_PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 4096,
    n_open: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Each token is in exactly one piece.

    A piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, as binary ``ids``. It
    is placed at ``offset`` in ``sequence_id``, which has ``padding`` unused token slots. Sequence ids are unique but
    not consecutive.

    A document is split only if it exceeds ``capacity``, or to fill a sequence whose padding would otherwise exceed
    ``max_padding``. At most one sequence per 16 partitions may exceed that limit. A null or empty text yields only the
    end-of-text token, and duplicate rows are not removed. Packing depends on input order, so the first pass is written
    to the checkpoint directory to prevent executor loss from changing the result.
    """
    if capacity < 1 or n_open < 1 or max_padding < 0:
        raise ValueError(
            "capacity and n_open must be at least 1, and max_padding at least 0."
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        )
        pieces = (
            _Piece(document_id, 0, len(ids) // ID_BYTES, memoryview(ids))
            for document_id, ids in rows
        )
        return _to_record_batches(
            _pack_best_fit(pieces, capacity, n_open, max_padding),
            2 * TaskContext.get().partitionId(),
        )

    def merge_underfilled(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        longest_first = group.sort_by(
            [(name, "descending") for name in ("length", "sequence_id", "offset")]
        )
        pieces = [
            _Piece(**row) for row in longest_first.select(_Piece._fields).to_pylist()
        ]
        buffers = list(
            _pack_best_fit(
                pieces, capacity, n_open * _PARTITIONS_PER_MERGE, max_padding
            )
        )
        filled = [buffer for buffer in buffers if buffer.room <= max_padding]
        remaining = (
            piece
            for buffer in buffers
            if buffer.room > max_padding
            for piece in buffer.pieces
        )
        merged = _to_record_batches(
            [*filled, *_pack_best_fit(remaining, capacity, 1, max_padding)],
            2 * key[0].as_py() + 1,
        )
        return pa.Table.from_batches(merged, _PIECE_SCHEMA)

    schema = from_arrow_schema(_PIECE_SCHEMA)
    packed = materialize(
        docs.select(doc_id(), readable().alias("text")).mapInArrow(
            pack_partition, schema
        )
    )
    is_underfilled = F.col("padding") > max_padding
    merge_group = F.expr(
        f"shiftright(sequence_id, {_SEQUENCE_BITS + 1}) div {_PARTITIONS_PER_MERGE}"
    )
    underfilled = packed.where(is_underfilled).withColumn("neighbourhood", merge_group)
    return packed.where(~is_underfilled).unionByName(
        underfilled.groupBy("neighbourhood").applyInArrow(merge_underfilled, schema)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, binary ``ids``, and piece ``offsets`` and ``doc_ids``.

    Sequences are padded to full capacity unless their length is a power of two, which a trainer can batch unpadded.
    """
    sequences = pieces.groupBy("sequence_id", "padding").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    n_bytes = F.expr(
        f"int({ID_BYTES} * (n_tokens + if(bit_count(n_tokens) = 1, 0, padding)))"
    )
    padded_ids = F.rpad(ids, n_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little"))).alias(
        "ids"
    )
    boundary_cols = F.col("pieces.offset").alias("offsets"), F.col(
        "pieces.doc_id"
    ).alias("doc_ids")
    return sequences.select("sequence_id", "n_tokens", padded_ids, *boundary_cols)
