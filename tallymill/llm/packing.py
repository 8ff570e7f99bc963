"""Sequence packing for training: large pieces are paired, and small pieces fill the remaining space by best fit.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed from its length
histogram, which has at most ``capacity`` rows. The plan is a list of runs, each assigning consecutive pieces to
consecutive sequences. Each piece's position is then derived from its row number within its length group. The result
matches packing all pieces in a single pass, regardless of data size or partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct

from tallymill.llm.numbering import add_group_row_numbers
from tallymill.sources.workspace import materialize


@dataclass(frozen=True)
class Run:
    """An assignment of ``count`` equal-length pieces, starting at row number ``first``, to consecutive sequences.

    Each sequence receives ``per_sequence`` pieces, starting at ``offset``.
    """

    length: int
    first: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are ordered by a hash of their ids,
    and duplicate rows are each assigned their own position. Other columns pass through.
    """
    input_df = pieces.drop("sequence_id", "offset")
    rows = materialize(
        input_df.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    runs = plan_runs(dict(rows.groupBy("length").count().collect()), capacity)
    schema = pa.schema({field.name: pa.int64() for field in fields(Run)})
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, runs)), schema)
    )
    numbered = add_group_row_numbers(rows, "length", ["doc_id", "piece"])
    assigned = numbered.join(broadcast(plan), "length").filter(
        "number >= first AND number < first + count"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - first) div per_sequence AS sequence_id",
        "offset + (number - first) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one ``(sequence_id, doc_ids, lengths, ids)`` row per sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    concat_expr = "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", concat_expr
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Compute the runs that pack ``histogram[length]`` pieces of each length.

    Each length splits only a few sequence ranges, and filling a range at least halves its free space. The plan
    therefore has at most about ``capacity * log(capacity)`` runs, regardless of the number of pieces.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have a length from 1 to {capacity}.")
    packer = _Packer(histogram, capacity)
    packer.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        packer.fit_small(length)
    return packer.runs


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.histogram = histogram
        self.unplaced = dict(histogram)
        self.runs: list[Run] = []
        self.n_sequences = 0
        # Ranges of sequences with equal free space as (gap, first sequence, number of sequences), smallest gap first.
        self.gaps: list[tuple[int, int, int]] = []

    def match_large(self, lengths: list[int]) -> None:
        """Pair the longest unplaced piece with the longest one that still fits. Three large pieces never fit."""
        while lengths:
            length = lengths[-1]
            candidates = lengths[: bisect_right(lengths, self.capacity - length)][-2:]
            if self.unplaced[length] == 1 and length in candidates:
                candidates.remove(length)
            pair_lengths = [length, *candidates[-1:]]
            n = min(
                self.unplaced[piece_length] // pair_lengths.count(piece_length)
                for piece_length in pair_lengths
            )
            gap, first_sequence = self.capacity, self._open(n)
            for piece_length in pair_lengths:
                gap = self._place(piece_length, 1, gap, first_sequence, n)
                if not self.unplaced[piece_length]:
                    lengths.remove(piece_length)
            insort(self.gaps, (gap, first_sequence, n))

    def fit_small(self, length: int) -> None:
        """Place each piece in the smallest gap that fits it. That gap remains the best fit until no more pieces fit."""
        while n_unplaced := self.unplaced[length]:
            best_fit_index = bisect_left(self.gaps, (length,))
            if best_fit_index == len(self.gaps):
                n_needed = -(-n_unplaced // (self.capacity // length))
                self.gaps.append((self.capacity, self._open(n_needed), n_needed))
            gap, first_sequence, n_available = self.gaps.pop(best_fit_index)
            per_sequence = min(gap // length, n_unplaced)
            n = min(n_available, n_unplaced // per_sequence)
            insort(
                self.gaps,
                (
                    self._place(length, per_sequence, gap, first_sequence, n),
                    first_sequence,
                    n,
                ),
            )
            if n < n_available:
                insort(self.gaps, (gap, first_sequence + n, n_available - n))

    def _open(self, n: int) -> int:
        self.n_sequences += n
        return self.n_sequences - n

    def _place(
        self, length: int, per_sequence: int, gap: int, first_sequence: int, n: int
    ) -> int:
        """Assign ``per_sequence`` pieces to each of ``n`` sequences with this gap, and return the remaining gap."""
        n_placed = self.histogram[length] - self.unplaced[length]
        self.runs.append(
            Run(
                length,
                n_placed,
                per_sequence * n,
                first_sequence,
                per_sequence,
                self.capacity - gap,
            )
        )
        self.unplaced[length] -= per_sequence * n
        return gap - per_sequence * length
