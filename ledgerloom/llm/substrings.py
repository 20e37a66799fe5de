"""Substring deduplication across documents using prefix doubling.

A word window (n-gram) can occur in two documents only if all of its sub-windows do. The search
therefore starts with short windows and doubles the length of only the repeated ones, until no
candidates remain or the target length is reached. Each longer window's hash is derived from the two
shorter windows that cover it (Karp, Miller and Rosenberg, 1972).

Only the first level has to scan every position. False positives are harmless at that stage, so the
early levels shuffle four bytes per window. The final level compares 128-bit fingerprints.

Texts are materialized once in blocks and never shuffled. At each level, a block sends its distinct
windows, packed by hash range, and receives a one-bit flag for each. Even a passage found in a third
of all documents costs only one entry per block. The flags are the only state kept between levels.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    mix64,
)
from ledgerloom.llm.staging import select_id_and_text, materialize_bucketed
from ledgerloom.llm.words import Words, iter_blocks
from ledgerloom.operators.frames import from_rows
from ledgerloom.session import materialize_with_metrics

_REQUEST_SCHEMA = "block bigint, hash_range bigint, repeated bigint, windows binary"
_RESPONSE_SCHEMA = (
    "block bigint, hash_range bigint, repeated bigint, length bigint, flags binary"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)
_FINGERPRINT_DTYPE = np.dtype([("name", "u8"), ("check", "u8"), ("doc_id", "i8")])
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    initial_length: int = 4,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``(doc_id, n_words, n_removed, removed, text)`` for every row. ``removed`` lists the
    removed word spans (zero-based, end-exclusive); ``text`` is the remaining words joined by single
    spaces. Windows are matched against the original input, and words are not normalized.

    ``initial_length`` is the window length at the first level, since nearly all shorter windows
    repeat. A task needs about thirty times ``block_bytes`` of memory, and larger blocks pack more
    windows into each shuffled row. Neither parameter affects the result.

    Null text is treated as empty, and an oversized text gets its own block. Rows with the same
    ``doc_id`` are not deduplicated against each other, and null ids sort last. Other columns are
    ignored, and empty input produces an empty result.
    """
    if min(window, initial_length) < 1:
        raise ValueError("A window has at least one word")
    blocks_df, num_hash_ranges = _materialize_blocks(
        select_id_and_text(docs), block_bytes
    )
    responses_df = from_rows(docs.sparkSession, [], _RESPONSE_SCHEMA)
    levels: list[int] = []

    def map_blocks(func, schema: str) -> DataFrame:
        lengths = tuple(levels)

        def process_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            return func(_Block(rows, block_responses, lengths, window, num_hash_ranges))

        return (
            blocks_df.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    has_candidates = True
    while has_candidates and window not in levels:
        levels.append(min(2 * levels[-1] if levels else initial_length, window))
        level_responses_df, metrics = materialize_with_metrics(
            _flag_repeated_windows(
                map_blocks(_Block.questions, _REQUEST_SCHEMA), levels[-1], window
            ),
            repeated=F.sum("repeated"),
        )
        responses_df, has_candidates = (
            responses_df.union(level_responses_df),
            metrics["repeated"],
        )
    return map_blocks(_Block.result, _RESULT_SCHEMA)


def _materialize_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows bucketed by ``block`` and the hash range count (about one per full block)."""

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_blocks(batches, size=block_bytes), first_block_id
        ):
            yield block.append_column("block", pa.array(np.full(len(block), block_id)))

    observation = Observation()
    blocks_df = docs.mapInArrow(
        assign_block_ids, "doc_id bigint, text string, block bigint"
    )
    bucketed_df = materialize_bucketed(
        blocks_df.observe(observation, F.sum(octet_length("text")).alias("bytes")),
        "block",
    )
    return bucketed_df, (observation.get["bytes"] or 0) // block_bytes + 1


def _flag_repeated_windows(
    requests_df: DataFrame, length: int, window: int
) -> DataFrame:
    """Flag each window that occurs in another block or, at the final level, under a smaller id."""

    def build_responses(requests: pa.Table) -> pa.Table:
        is_final_level = length == window
        windows, counts = from_binary_array(
            requests["windows"], _FINGERPRINT_DTYPE if is_final_level else np.uint32
        )
        flags = (
            _occurs_in_earlier_doc(windows)
            if is_final_level
            else _flag_duplicate_hashes(windows)
        )
        flags_by_block = np.split(flags, np.cumsum(counts)[:-1])
        return pa.table(
            {
                "block": requests["block"],
                "hash_range": requests["hash_range"],
                "repeated": requests["repeated"].to_numpy()
                + [part.sum() for part in flags_by_block],
                "length": np.full(len(requests), length),
                "flags": [np.packbits(part).tobytes() for part in flags_by_block],
            }
        )

    return requests_df.groupBy("hash_range").applyInArrow(
        build_responses, _RESPONSE_SCHEMA
    )


def _flag_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    packed = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    same_as_next = np.flatnonzero(packed[1:] >> 32 == packed[:-1] >> 32)
    flags = np.zeros(len(hashes), bool)
    flags[
        packed[np.concatenate([same_as_next, same_as_next + 1])].astype(np.uint32)
    ] = True
    return flags


def _occurs_in_earlier_doc(windows: np.ndarray) -> np.ndarray:
    groups = _WindowGroups(windows["name"], windows["check"])
    return (
        groups.spread(groups.reduce(np.minimum, windows["doc_id"])) < windows["doc_id"]
    )


class _WindowGroups:
    """Windows grouped by hash and optional secondary hashes, in ascending hash order."""

    def __init__(self, hashes: np.ndarray, *secondary_hashes: np.ndarray):
        self._order = (
            np.lexsort([*secondary_hashes, hashes])
            if secondary_hashes
            else np.argsort(hashes)
        )
        self._starts = run_starts(
            *(column[self._order] for column in (hashes, *secondary_hashes))
        )
        self.firsts = self._order[self._starts]

    def reduce(self, ufunc: np.ufunc, window_values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(window_values[self._order], self._starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        window_values = np.empty(len(self._order), group_values.dtype)
        group_sizes = np.diff(self._starts, append=len(self._order))
        window_values[self._order] = np.repeat(group_values, group_sizes)
        return window_values


class _Block:
    """A block's candidate windows of length ``lengths[-1]``, rebuilt from earlier responses."""

    def __init__(
        self,
        rows: pa.Table,
        responses: pa.Table,
        lengths: Sequence[int],
        window: int,
        num_hash_ranges: int,
    ):
        self._rows = rows
        self._answers = responses.sort_by("hash_range")
        self._window = window
        self._hash_ranges = num_hash_ranges
        self._words = Words(rows["text"])
        self._hashes, self._remaining = self._words.hashes(), self._words.remaining()
        self._doc_ids = np.repeat(
            rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), self._words.counts
        )

        self._length, self._starts, self._names = (
            1,
            np.arange(len(self._hashes)),
            self._hashes,
        )
        for length in lengths:
            while self._length < length:
                self._extend(min(2 * self._length, length))
            self._group()
            if length != lengths[-1]:
                is_repeated = self._equal.spread(self._repeats_here | self._flags())
                self._starts, self._names = (
                    self._starts[is_repeated],
                    self._names[is_repeated],
                )

    def questions(self) -> pa.Table:
        """Pack the distinct candidates into one request row per hash range."""
        first_indices = self._equal.firsts
        if self._length == self._window:
            columns = [
                self._names[first_indices],
                self._checks[0][first_indices],
                self._smallest_ids,
            ]
            windows = np.rec.fromarrays(columns, dtype=_FINGERPRINT_DTYPE)
        else:
            windows = self._names[first_indices].astype(np.uint32)
        hash_ranges, counts = self._asked_ranges()
        return pa.table(
            {
                "block": np.full(len(counts), self._rows["block"][0].as_py()),
                "hash_range": hash_ranges,
                "repeated": np.diff(
                    lengths_to_offsets(self._repeats_here)[lengths_to_offsets(counts)]
                ),
                "windows": to_binary_array(windows, counts),
            }
        )

    def result(self) -> pa.Table:
        starts = self._starts[:0]
        if self._length == self._window:
            is_local_duplicate = self._doc_ids[self._starts] > self._equal.spread(
                self._smallest_ids
            )
            starts = self._starts[
                is_local_duplicate | self._equal.spread(self._flags())
            ]
        coverage_deltas = np.zeros(len(self._hashes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self._window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        counts = self._words.counts
        row_indices = parent_indices(counts)
        offsets = lengths_to_offsets(counts)
        run_offsets = np.append(run_starts(row_indices, is_removed), len(row_indices))
        removed_runs = np.flatnonzero(is_removed[run_offsets[:-1]])
        span_rows = row_indices[run_offsets[removed_runs]]
        spans = pa.StructArray.from_arrays(
            [
                run_offsets[idx] - offsets[span_rows]
                for idx in (removed_runs, removed_runs + 1)
            ],
            ["start", "end"],
        )
        n_removed = np.diff(lengths_to_offsets(is_removed)[offsets])
        retained_words = to_list_array(
            self._words.strings().filter(~is_removed), counts - n_removed
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "n_words": counts,
                "n_removed": n_removed,
                "removed": to_list_array(
                    spans, np.bincount(span_rows, minlength=len(counts))
                ),
                "text": pc.binary_join(retained_words, " "),
            }
        )

    def _extend(self, length: int) -> None:
        """Extend to ``length``, keeping windows in one text whose sub-windows are all candidates."""
        step = length - self._length
        left_starts = self._starts[:-step]
        right_starts = self._starts[step:]
        can_extend = (right_starts - left_starts == step) & (
            self._remaining[left_starts] >= length
        )
        self._names = mix64(
            (self._names[:-step] * GOLDEN_RATIO_64 + self._names[step:])[can_extend]
        )
        self._length, self._starts = length, left_starts[can_extend]

    def _group(self) -> None:
        self._checks = [self._second_hash()] if self._length == self._window else []
        self._equal = _WindowGroups(self._names, *self._checks)
        doc_ids = self._doc_ids[self._starts]
        self._smallest_ids = self._equal.reduce(np.minimum, doc_ids)
        self._repeats_here = self._smallest_ids < self._equal.reduce(
            np.maximum, doc_ids
        )

    def _second_hash(self) -> np.ndarray:
        hashes = np.zeros(len(self._starts), np.uint64)
        for offset in range(self._length):
            hashes = mix64(hashes ^ self._hashes[self._starts + offset])
        return hashes

    def _asked_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty hash ranges (by high bits) and their distinct candidate counts."""
        ranges = (self._names[self._equal.firsts] >> 32) * np.uint64(
            self._hash_ranges
        ) >> 32
        range_starts = run_starts(ranges)
        return ranges[range_starts].astype(np.int64), np.diff(
            range_starts, append=len(ranges)
        )

    def _flags(self) -> np.ndarray:
        """Unpack the response flag for each distinct candidate of the current length."""
        responses = self._answers.filter(
            pc.equal(self._answers["length"], self._length)
        )
        parts = [
            np.unpackbits(np.frombuffer(flags.as_buffer(), np.uint8), count=count).view(
                bool
            )
            for flags, count in zip(
                responses["flags"], self._asked_ranges()[1], strict=True
            )
        ]
        return np.concatenate([np.zeros(0, bool), *parts])
