"""Packing tokenised documents into training sequences by the online sum-of-squares rule (Csirik et al., 2006).

The rule keeps the numbers of open windows at all fill levels small and even, so that there is nearly
always a window that the next document completes.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingloom.llm.frames import validate_and_configure, sanitize_text
from ratingloom.llm.tokenizing import TOKEN_DTYPE, TextEncoder
from ratingloom.llm.words import iter_batch_slices
from ratingloom.sources.files import SharedPath

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<row_id: long, doc_id: long, doc_tokens: long, start: long, length: long, offset: long>>"
)

_SEQUENCES_PER_BATCH = 512
_MAX_FILES_MEASURED = 1_000


class Piece(NamedTuple):
    """The ``ids`` of a document from position ``start`` on; the whole document has ``doc_tokens``."""

    row_id: int
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_DTYPE.itemsize

    def part(self, first: int, end: int) -> Self:
        return self._replace(
            start=self.start + first,
            ids=self.ids[first * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize],
        )


class LevelPacker:
    """Packs a stream of documents into windows of ``capacity`` tokens, each a list of pieces.

    ``levels[h]`` counts the open windows that hold ``h`` tokens. A document is cut only if it is longer than
    a window, or when the open windows are closed and their gaps exceed ``max_padding`` of the tokens. They
    are closed at the end of the stream, and whenever there are ``max_open``, which bounds the memory.
    """

    def __init__(self, capacity: int, max_padding: float, max_open: int = 4_096):
        self.capacity = capacity
        self.max_padding = max_padding
        self.max_open = max_open
        self._reset()

    def _reset(self) -> None:
        self.levels = np.zeros(self.capacity + 1, np.int32)
        self._windows: dict[int, deque[list[Piece]]] = defaultdict(deque)
        self._open = self._tokens = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """The windows, as they are closed."""
        for document in documents:
            for first in range(0, document.length, self.capacity):
                yield from self._place(document.part(first, first + self.capacity))
            if self._open >= self.max_open:
                yield from self._close_all()
        yield from self._close_all()

    def best_level(self, size: int) -> int:
        """The level at which ``size`` more tokens leave the least sum of squared counts; 0 opens a window.

        Moving a window from level h to h + size changes the sum by (2 n[h + size] + 1) - (2 n[h] - 1),
        where empty and full windows have no term. Ties go to the fullest window.
        """
        room = self.capacity - size
        change = 2 * (self.levels[size:] - self.levels[: room + 1] + 1)
        change[0] -= 1
        change[room] -= 1
        change[1:][self.levels[1 : room + 1] == 0] = np.iinfo(change.dtype).max
        return room - int(change[::-1].argmin())

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        level, window = self.best_level(piece.length), []
        if level:
            window = self._windows[level].popleft()
            self.levels[level] -= 1
            self._open -= 1
        window.append(piece)
        self._tokens += piece.length
        level += piece.length
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.levels[level] += 1
            self._open += 1

    def _close_all(self) -> Iterator[list[Piece]]:
        """Let the fullest windows go as they are while padding allows, and top up the others from the emptiest."""
        queue = deque(
            window
            for level in sorted(self._windows, reverse=True)
            for window in self._windows[level]
        )
        allowance = self.max_padding * self._tokens
        self._reset()
        while queue:
            window = queue.popleft()
            gap = self.capacity - sum(piece.length for piece in window)
            allowance -= gap
            while allowance < 0 < gap and queue:
                piece = queue[-1].pop()
                window.append(piece.part(0, gap))
                if piece.length > gap:
                    queue[-1].append(piece.part(gap, piece.length))
                elif not queue[-1]:
                    queue.pop()
                gap -= window[-1].length
            yield window


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end: bytes
) -> Iterator[Piece]:
    for batch in batches:
        for slab in iter_batch_slices(batch["text"]):
            rows = batch[slab]
            encoded = encoder.encode(rows["text"])
            for row_id, doc_id, ids in zip(
                rows["row_id"].to_pylist(), rows["doc_id"].to_pylist(), encoded
            ):
                yield Piece(
                    row_id, doc_id, len(ids) // TOKEN_DTYPE.itemsize + 1, 0, ids + end
                )


def _build_sequence(
    sequence_id: int, window: list[Piece], capacity: int, pad: bytes
) -> dict:
    pieces, filled = [], 0
    for piece in window:
        pieces.append(
            (
                piece.row_id,
                piece.doc_id,
                piece.doc_tokens,
                piece.start,
                piece.length,
                filled,
            )
        )
        filled += piece.length
    padding = pad * (0 if filled.bit_count() == 1 else capacity - filled)
    ids = b"".join([*(piece.ids for piece in window), padding])
    return {
        "sequence_id": sequence_id,
        "n_tokens": filled,
        "ids": ids,
        "pieces": pieces,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    capacity: int = 2_048,
    pad_id: int = 0,
    max_padding: float = 0.002,
) -> DataFrame:
    """Tokenise each whole text, end it with ``end_id`` and pack the ids into rows of ``SEQUENCE_SCHEMA``.

    ``ids`` holds little-endian unsigned 32-bit numbers: ``n_tokens`` from the ``pieces``, and then
    ``pad_id`` up to ``capacity`` unless ``n_tokens`` is a power of two. Padding is at most ``max_padding``
    of the tokens, and one sequence's worth each time that a ``LevelPacker`` closes its windows.

    Each partition is packed in its own order, so nothing is shuffled and a shuffled corpus stays shuffled.
    A task's sequences are complete in themselves, and a retry over a stored table makes the same ones.
    ``sequence_id`` is unique and ascending but has gaps. A null or empty text is just its end id. Every row
    is packed, also if its ``doc_id`` is null or repeated; ``row_id`` tells the pieces of such rows apart.
    Other columns are ignored, and an empty input gives no sequences.
    """
    validate_and_configure(docs, "doc_id", "text")
    if capacity < 1:
        raise ValueError(f"A sequence holds at least one token, not {capacity}.")
    schema = StructType.fromDDL(SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    end, pad = (np.array(token, TOKEN_DTYPE).tobytes() for token in (end_id, pad_id))
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps a broadcast value from task to task, and with it the words that its encoder has learned.
        if "encoder" not in shared.value:
            shared.value["encoder"] = TextEncoder(shared.value["definition"])
        documents = _tokenize_documents(batches, shared.value["encoder"], end)
        if first := next(documents, None):
            windows = LevelPacker(capacity, max_padding).pack(chain([first], documents))
            numbered = enumerate(windows, start=first.row_id)
            sequences = (
                _build_sequence(number, window, capacity, pad)
                for number, window in numbered
            )
            for some in batched(sequences, _SEQUENCES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(some), arrow_schema)

    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("doc_id").cast("long"),
        sanitize_text(),
    )
    return rows.mapInArrow(pack, schema)


def coalesce_small_partitions(table: DataFrame, min_bytes: int = 2**22) -> DataFrame:
    """Join up the partitions of a small stored table, since each ends in one sequence that is not full."""
    files = table.inputFiles()
    if not 0 < len(files) <= _MAX_FILES_MEASURED:
        return table
    size = sum(SharedPath.from_uri(table.sparkSession, file).size() for file in files)
    return table.coalesce(1 + size // min_bytes)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences: its ``sequence_id``, its fields and its own ``ids``."""
    pieces = sequences.select("sequence_id", F.inline("pieces"), "ids")
    size = TOKEN_DTYPE.itemsize
    return pieces.withColumn(
        "ids",
        F.expr(f"substring(ids, int(`offset` * {size} + 1), int(length * {size}))"),
    )
