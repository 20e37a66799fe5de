"""Document quality scoring with a factorisation machine over words, text statistics and metadata.

Hashed word features capture the topic, while text statistics capture capitalisation, list-like
structure and repetition. Feature interactions let the effect of one depend on another: few distinct
words are normal in a long text but a strong sign of low quality in a short one.

The model is fitted on a bounded sample of the labelled rows. Scoring is one pass without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    from_binary_array,
    parent_indices,
    run_starts,
)
from ledgerloom.llm.factorisation import FactorisationMachine, SparseRows
from ledgerloom.llm.staging import select_id_and_text
from ledgerloom.llm.words import Words, iter_blocks
from ledgerloom.operators.lookups import lookup

_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b" \t",
    b"\n",
)
# Symbols and control characters fall into one extra catch-all class.
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                index
                for index, char_class in enumerate(_CHARACTER_CLASSES)
                if byte in char_class
            ),
            len(_CHARACTER_CLASSES),
        )
        for byte in range(256)
    ]
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_NUM_STATISTICS = _NUM_CHARACTER_CLASSES + 6
_NUM_KNOTS = 16

# Feature vector layout: bias, knots of the text statistics, hashed metadata, hashed words.
_METADATA_OFFSET = 1 + _NUM_STATISTICS * _NUM_KNOTS
_METADATA_SLOTS = 1 << 10
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_SLOTS
_WORD_HASH_BITS = 16
_NUM_FEATURES = _WORD_OFFSET + (1 << _WORD_HASH_BITS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine of fixed size (a few megabytes) and its metadata columns."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Predict the probability that a row's label is 1, using only its full ``text`` and metadata.

        Null text is scored as an empty string, and null metadata as a separate category.
        """
        machine = self.machine

        @arrow_udf("double")
        def quality_score(text: pa.Array, metadata: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": text, "metadata": metadata})
            scores = [
                machine.probabilities(_extract_features(block))
                for block in iter_blocks([batch])
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return quality_score(col("text").cast("string"), _metadata_slots(self.metadata))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    sample_size: int = 10_000,
    rank: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1) on up to ``sample_size`` labelled documents.

    The sample is drawn by a seeded hash of ``doc_id``. Each ``metadata`` column is treated as
    categorical, so numeric columns should be binned first.

    Null labels, null ids and labels without a matching document are dropped. Multiple labels for a
    document are averaged, and only one row is used per duplicate id. With no training data, every
    score is 0.5. Other columns of both tables are ignored.
    """
    sample_hash = xxhash64(lit(seed), "doc_id")
    sample = (
        labels.select(col("doc_id").cast("bigint"), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("target"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_hash, "doc_id")
        .limit(sample_size)
    )

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            rows = _extract_features(block)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "target": block["target"],
                    "features": to_binary_array(rows.features, rows.lengths),
                    "values": to_binary_array(rows.values, rows.lengths),
                }
            )

    examples = (
        select_id_and_text(docs, _metadata_slots(metadata).alias("metadata"))
        .join(lookup(sample), "doc_id")
        .mapInArrow(
            extract_examples,
            "doc_id bigint, target double, features binary, values binary",
        )
        .groupBy("doc_id", "target")
        .agg(F.min(struct("features", "values")).alias("example"))
        .select("doc_id", "target", "example.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features, lengths = from_binary_array(examples["features"], np.int32)
    rows = SparseRows(
        features, from_binary_array(examples["values"], np.float32)[0], lengths
    )
    machine = FactorisationMachine.fit(
        rows, examples["target"].to_numpy(), _NUM_FEATURES, rank, seed
    )
    return QualityModel(machine, tuple(metadata))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns and duplicates."""
    return docs.filter(model.score() >= threshold)


def _metadata_slots(metadata: Sequence[Column]) -> Column:
    slots = (
        pmod(xxhash64(lit(index), column.cast("string")), lit(_METADATA_SLOTS))
        for index, column in enumerate(metadata)
    )
    return array(*slots).cast("array<int>")


def _extract_features(block: pa.RecordBatch) -> SparseRows:
    words = Words(block["text"], lower=True)
    rows = np.arange(len(block))
    hashes = words.hashes()
    word_rows = parent_indices(words.counts)
    term_rows, term_buckets, term_counts = _count_hash_buckets(
        word_rows, hashes, _WORD_HASH_BITS
    )

    # Interpolate each statistic between its two adjacent knots so that its effect can be non-linear.
    scaled = np.clip(_text_statistics(block["text"], words, hashes), 0, 1) * (
        _NUM_KNOTS - 1
    )
    lower_knot = np.minimum(scaled.astype(int), _NUM_KNOTS - 2)
    knots = (1 + np.arange(_NUM_STATISTICS) * _NUM_KNOTS + lower_knot).ravel()
    upper_weight = (scaled - lower_knot).ravel()
    knot_rows = np.repeat(rows, _NUM_STATISTICS)

    metadata = block["metadata"].flatten().to_numpy()
    feature_groups = [
        (rows, 0, 1),
        (knot_rows, knots, 1 - upper_weight),
        (knot_rows, knots + 1, upper_weight),
        (np.repeat(rows, len(metadata) // len(rows)), _METADATA_OFFSET + metadata, 1),
        (
            term_rows,
            _WORD_OFFSET + term_buckets,
            np.sqrt(term_counts / words.counts[term_rows]),
        ),
    ]
    row_indices, features, values = map(
        np.concatenate, zip(*(np.broadcast_arrays(*g) for g in feature_groups))
    )
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        features[order].astype(np.int32),
        values[order].astype(np.float32),
        np.bincount(row_indices),
    )


def _text_statistics(texts: pa.Array, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute one row of statistics per text, scaled to approximately [0, 1]."""

    def sum_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, minlength=len(texts))

    text_bytes, sizes = from_binary_array(texts, np.uint8)
    flat_indices = (
        parent_indices(sizes) * _NUM_CHARACTER_CLASSES + _BYTE_TO_CLASS[text_bytes]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * _NUM_CHARACTER_CLASSES
    ).reshape(-1, _NUM_CHARACTER_CLASSES)

    word_rows = parent_indices(words.counts)
    num_words = np.maximum(words.counts, 1)
    term_rows, _, term_counts = _count_hash_buckets(word_rows, hashes, 40)
    is_same_text = word_rows[1:] == word_rows[:-1]
    bigrams = (hashes[:-1] * GOLDEN_RATIO_64 + hashes[1:])[is_same_text]
    bigram_rows, _, bigram_counts = _count_hash_buckets(
        word_rows[1:][is_same_text], bigrams, 40
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            np.log2(1 + words.counts) / 15,
            sum_per_text(word_rows, words.lengths) / num_words / 15,
            sum_per_text(term_rows) / num_words,
            np.sqrt(sum_per_text(term_rows, term_counts**2)) / num_words,
            sum_per_text(bigram_rows, bigram_counts - 1) / num_words,
            np.sqrt(
                sum_per_text(word_rows[1:], is_same_text & (hashes[1:] == hashes[:-1]))
                / num_words
            ),
        ]
    )


def _count_hash_buckets(
    row_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Count hashes by row and bucket (the high ``bits`` bits), returning ``(rows, buckets, counts)``."""
    keys = np.sort(row_indices << bits | (hashes >> (64 - bits)).astype(np.int64))
    unique_indices = run_starts(keys)
    unique_keys = keys[unique_indices]
    return (
        unique_keys >> bits,
        unique_keys & ((1 << bits) - 1),
        np.diff(unique_indices, append=len(keys)),
    )
