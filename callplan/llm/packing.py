"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a fixed number of open sequences. A document goes into the fullest sequence that can
hold it; if none can, the fullest sequence is emitted. Only the token ids of sequences still open at the
end are shuffled, to be merged with the leftovers of neighbouring partitions.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched, count
from operator import attrgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    floor,
    inline,
    lit,
    repeat,
    shiftright,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callplan.llm.columns import text_or_empty
from callplan.llm.tasks import WorkerSingleton, split_batches
from callplan.llm.tokenizing import ID_BYTES, Encoder
from callplan.sources.scratch import materialize

# A sequence id holds the partition id in its high bits and a per-partition counter in this many low bits.
COUNTER_BITS = 32

# Number of partitions whose leftover sequences are merged by one task.
MERGED_PARTITIONS = 8

SEQUENCES_PER_BATCH = 512

_remaining_capacity = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    document: Any
    doc_tokens: int
    start: int
    ids: memoryview

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class OpenSequence:
    """A sequence that is being filled."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def take(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= len(head.ids)
        return remainder


@dataclass(frozen=True)
class PackingConfig:
    """Raising ``open_windows`` or ``max_padding`` reduces document splits, at the cost of memory or padding respectively.

    A sequence about to be emitted with more than ``max_padding`` free slots is first filled with the head of the
    document that did not fit. With ``max_padding=length``, only documents longer than a sequence are split.
    """

    length: int = 2048
    open_windows: int = 128
    max_padding: int = 8

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                f"length and open_windows must be positive, and max_padding not negative: {self}"
            )

    def place(
        self, pieces: Iterable[Piece], sequence_ids: Iterator[int]
    ) -> Iterator[OpenSequence]:
        """Yield sequences as they close, then those still open, marking any with free capacity as leftovers."""
        open_sequences: list[OpenSequence] = []
        for piece in pieces:
            while len(piece.ids) >= self.length:
                sequence = OpenSequence(next(sequence_ids), self.length)
                piece = sequence.take(piece)
                yield sequence
            while piece.ids:
                best_fit_index = bisect_left(
                    open_sequences, len(piece.ids), key=_remaining_capacity
                )
                if best_fit_index == self.open_windows:
                    fullest = open_sequences.pop(0)
                    if fullest.room > self.max_padding:
                        piece = fullest.take(piece)
                    yield fullest
                else:
                    sequence = (
                        open_sequences.pop(best_fit_index)
                        if best_fit_index < len(open_sequences)
                        else OpenSequence(next(sequence_ids), self.length)
                    )
                    piece = sequence.take(piece)
                    insort(open_sequences, sequence, key=_remaining_capacity)
        for sequence in open_sequences:
            sequence.leftover = sequence.room > 0
            yield sequence

    def merge(self, leftovers: Iterable[OpenSequence]) -> Iterator[OpenSequence]:
        """Move pieces from the emptiest sequences into the fullest, so that at most one exceeds ``max_padding``."""
        sequences = deque(sorted(leftovers, key=attrgetter("room", "sequence_id")))
        while sequences:
            fullest = sequences.popleft()
            while sequences and (
                fullest.room > self.max_padding
                or fullest.room >= len(sequences[-1].pieces[-1].ids)
            ):
                emptiest = sequences.pop()
                piece = emptiest.pieces.pop()
                emptiest.room += len(piece.ids)
                if (remainder := fullest.take(piece)).ids:
                    emptiest.take(remainder)
                if emptiest.pieces:
                    sequences.append(emptiest)
            yield fullest


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each document with a tokenizer definition, append ``eos_id``, and return one row per packed sequence.

    Each row has a unique ``sequence_id``, ``n_tokens``, the unpadded ``token_ids`` (little-endian uint32) and
    ``pieces``. A piece records its ``document``, that document's token count (``doc_tokens``), its ``start`` in
    the document, its ``length`` and its ``offset`` in the sequence. Every token belongs to exactly one piece.

    Null or empty text encodes to just ``eos_id``, and long texts span multiple sequences. Every row is packed,
    including duplicates and rows with null ids. Other columns are ignored; empty input produces no sequences.
    """
    encoder = WorkerSingleton(documents.sparkSession, Encoder, tokenizer)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    texts = documents.select(
        col(id_column).alias("document"), text_or_empty(text_column).alias("text")
    )
    piece_type = f"struct<document: {texts.dtypes[0][1]}, doc_tokens: long, start: long, length: long, offset: long>"
    schema = StructType.fromDDL(
        f"sequence_id long, n_tokens long, token_ids binary, pieces array<{piece_type}>, leftover boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, "text"):
            for document_id, token_bytes in zip(
                batch["document"].to_pylist(), encoder.get().encode(batch["text"])
            ):
                token_ids = memoryview(token_bytes + eos_bytes).cast("I")
                yield Piece(document_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << COUNTER_BITS)
        return _to_batches(
            packing.place(encode_batches(batches), sequence_ids), arrow_schema
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        sequences = (_from_row(row, packing.length) for row in leftovers.to_pylist())
        return pa.Table.from_batches(
            _to_batches(packing.merge(sequences), arrow_schema), arrow_schema
        )

    packed = materialize(texts.mapInArrow(pack_partition, schema))
    partition_group = floor(shiftright("sequence_id", COUNTER_BITS) / MERGED_PARTITIONS)
    merged = (
        packed.where("leftover")
        .groupBy(partition_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, each with its slice of ``token_ids``."""
    piece_token_ids = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).withColumn(
        "token_ids", piece_token_ids
    )


def pad_token_ids(length: int, pad_id: int = 0) -> Column:
    """Pad ``token_ids`` to ``length``. Sequences whose token count is a power of two are left unpadded."""
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens).cast("int")
    )
    return concat(
        "token_ids",
        unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)),
    )


def _to_batches(
    sequences: Iterable[OpenSequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(sequences, SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [_to_row(sequence) for sequence in batch], schema
        )


def _to_row(sequence: OpenSequence) -> dict:
    offsets = [0, *accumulate(len(piece.ids) for piece in sequence.pieces)]
    return {
        "sequence_id": sequence.sequence_id,
        "n_tokens": offsets[-1],
        "token_ids": b"".join(piece.ids for piece in sequence.pieces),
        "pieces": [
            (piece.document, piece.doc_tokens, piece.start, len(piece.ids), offset)
            for piece, offset in zip(sequence.pieces, offsets)
        ],
        "leftover": sequence.leftover,
    }


def _from_row(row: dict, length: int) -> OpenSequence:
    sequence = OpenSequence(row["sequence_id"], length)
    token_ids = memoryview(row["token_ids"]).cast("I")
    for piece in row["pieces"]:
        piece_token_ids = token_ids[piece["offset"] : piece["offset"] + piece["length"]]
        sequence.take(
            Piece(
                piece["document"], piece["doc_tokens"], piece["start"], piece_token_ids
            )
        )
    return sequence
