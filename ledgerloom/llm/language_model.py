"""Score texts with a causal self-attention model trained on the corpus itself.

Texts are tokenized once and materialized. Training makes one pass over all training documents, in a
few phases of increasing size: in each, every task trains a model replica on its own partition, and
the replicas are then averaged. Scoring slides overlapping windows over whole texts.

A smoothed unigram model provides a baseline score. Its vocabulary grows with the corpus, so only
the most common words are broadcast. The rest are looked up with a join, which is free of skew
because the frequent keys have been removed.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
)
from ledgerloom.llm.attention import AttentionModel, ModelConfig, Trainer
from ledgerloom.llm.staging import select_id_and_text
from ledgerloom.llm.subwords import SharedVocabulary, open_ranks, read_ranks, append_eos
from ledgerloom.llm.words import Words, iter_blocks
from ledgerloom.session import materialize_as_parquet

_COMMON_WORDS = 1 << 18
_MAX_COMMON_WORD_LENGTH = 64
_BLOCK_BYTES = 2 << 20
_COUNT_BATCH_SIZE = 16 << 20

# Cumulative fractions of the training documents after which replicas are averaged. Replicas diverge
# most early in training, so the first phases are short.
_PHASE_ENDS = (1 / 64, 1 / 8, 1)
_LEARNING_RATES = (0.03, 0.02, 0.01)

_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_common bigint, common_score double, "
    "rare_words array<string>, ids binary"
)


class _WordCounts(NamedTuple):
    """Training token counts: a table of ``word`` and ``uses``, plus the EOS count and totals."""

    table: DataFrame
    ends: int
    total: int
    distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    ranks_path: str,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row.

    Each text is split into ASCII-lowercased words followed by an EOS token. ``ranks_path`` is the
    ``tiktoken`` file for subword tokenization. Besides ``doc_id`` and ``held_out``, the result has:

    * ``score``: the model's log10 probability of the text's ``n_subwords`` subwords;
    * ``base_score``: the unigram log10 probability of its ``n_tokens`` tokens (words and EOS), from
      counts over the ``train_tokens`` with add-0.5 smoothing and one entry for all unknown words;
    * ``n_known``: the number of those tokens that occur in the training data.

    Null text is treated as empty. Duplicate rows are each trained on and scored, and ids, including
    nulls, are passed through. With no training data, all subwords are equally likely. The model
    depends slightly on partitioning; the counts do not. Extra columns are ignored, and empty input
    returns an empty result.
    """
    texts = select_id_and_text(docs, held_out.eqNullSafe(True).alias("held_out"))
    counts = _count_words(texts.filter(~col("held_out")))
    eos_id = max(read_ranks(Path(ranks_path).read_bytes()).values()) + 1
    encoded = _encode_texts(texts, counts, ranks_path, eos_id)
    encoded = materialize_as_parquet(
        encoded.withColumn("row", monotonically_increasing_id())
    )
    id_to_symbol, log_shares, model = _train(
        encoded.filter(~col("held_out")), eos_id, config, seed
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "ids"):
            ids, lengths = from_binary_array(block["ids"], np.min_scalar_type(eos_id))
            log_probs = model.log_probabilities(id_to_symbol.take(ids), lengths)
            log_probs += log_shares.take(ids)
            scores = np.add.reduceat(
                log_probs, lengths_to_offsets(lengths)[:-1]
            ) / np.log(10)
            scored = block.drop_columns("ids").append_column("score", pa.array(scores))
            yield scored.append_column("n_subwords", pa.array(lengths))

    model_input = encoded.drop("rare_words")
    scored_schema = (
        f"{model_input.drop('ids').schema.toDDL()}, score double, n_subwords bigint"
    )
    word_score = log10(2 * col("uses") + 1)
    rare_scores = (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(counts.table.hint("merge"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(word_score).alias("rare_score"))
    )
    log_normalizer = float(np.log10(2 * counts.total + counts.distinct + 1))
    base_score = (
        col("common_score") + col("rare_score") - col("n_tokens") * log_normalizer
    )
    return (
        model_input.mapInArrow(score_partition, scored_schema)
        .join(rare_scores, "row", "left")
        .fillna(0, ["n_rare", "rare_score"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_common") + col("n_rare")).alias("n_known"),
            lit(counts.total).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            "n_subwords",
        )
    )


def _count_words(train_df: DataFrame) -> _WordCounts:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches, size=_COUNT_BATCH_SIZE):
            words = [
                Words(block["text"], lower=True).strings()
                for block in iter_blocks([batch])
            ]
            batch_counts = pa.chunked_array(words, pa.string()).value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["word", "uses"])

    table = materialize_as_parquet(
        train_df.select("text")
        .mapInArrow(count_partition, "word string, uses bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    n_eos = train_df.count()
    n_words, n_distinct = table.agg(F.sum("uses"), F.count("*")).first()
    return _WordCounts(table, n_eos, (n_words or 0) + n_eos, n_distinct + (n_eos > 0))


def _encode_texts(
    texts: DataFrame, counts: _WordCounts, ranks_path: str, eos_id: int
) -> DataFrame:
    """Return each text's token ids, rare words, and sum of log10(2 * uses + 1) over other tokens."""
    spark, n_eos = texts.sparkSession, counts.ends
    vocabulary = SharedVocabulary(spark, ranks_path, open_ranks)
    common = spark.sparkContext.broadcast(
        _most_common_words(counts.table).toArrow().combine_chunks()
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_scores = np.log10(2 * common.value["uses"].to_numpy() + 1)
        for block in iter_blocks(batches, size=_BLOCK_BYTES):
            tokenized = Words(block["text"], lower=True)
            words = tokenized.strings().dictionary_encode()
            row_indices = parent_indices(tokenized.counts)
            # Build the hash table on the block's words, which are fewer than the common words.
            indices = (
                pc.index_in(common.value["word"], words.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            dictionary_scores = np.zeros(len(words.dictionary) + 1)
            dictionary_scores[indices] = common_scores
            scores = dictionary_scores.take(words.indices.to_numpy())
            n_rare = np.bincount(row_indices[scores == 0], minlength=len(block))
            ids = vocabulary.opened().encode(words, tokenized.counts)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "held_out": block["held_out"],
                    "n_tokens": tokenized.counts + 1,
                    "n_common": tokenized.counts - n_rare + (n_eos > 0),
                    "common_score": np.bincount(row_indices, scores, len(block))
                    + np.log10(2 * n_eos + 1),
                    "rare_words": to_list_array(
                        words.filter(scores == 0).dictionary_decode(), n_rare
                    ),
                    "ids": to_binary_array(
                        *append_eos(ids, eos_id, np.min_scalar_type(eos_id))
                    ),
                }
            )

    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _most_common_words(counts: DataFrame) -> DataFrame:
    """Return the short words above a frequency cutoff that keeps at most ``_COMMON_WORDS``."""
    counts = counts.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    histogram = (
        counts.groupBy(floor(log2("uses") * 8))
        .agg(F.max("uses"), F.count("*"))
        .collect()
    )
    n_words = 0
    for _, max_frequency, bucket_size in sorted(histogram, reverse=True):
        n_words += bucket_size
        if n_words > _COMMON_WORDS:
            return counts.filter(col("uses") > max_frequency)
    return counts


def _train(
    train_df: DataFrame, eos_id: int, config: ModelConfig, seed: int
) -> tuple[np.ndarray, np.ndarray, AttentionModel]:
    """Return each token id's symbol, its log share of that symbol, and the trained model."""
    id_dtype = np.min_scalar_type(eos_id)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(eos_id + 1)
        for block in iter_blocks(batches, "ids"):
            counts += np.bincount(
                from_binary_array(block["ids"], id_dtype)[0], minlength=len(counts)
            )
        return counts

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Train a replica and return its token count, followed by its weights times that count."""
        replica = model.with_weights(model.weights.copy())
        trainer = Trainer(replica, learning_rate, seed)
        n_tokens = 0
        for block in iter_blocks(batches, "ids"):
            ids, lengths = from_binary_array(block["ids"], id_dtype)
            trainer.learn(id_to_symbol.take(ids), lengths)
            n_tokens += len(ids)
        return n_tokens * np.append(1.0, replica.weights)

    frequencies = _sum_task_vectors(train_df, count_tokens, eos_id + 1) + 0.1
    frequencies /= frequencies.sum()
    id_to_symbol = _assign_symbols(frequencies, config.symbols)
    symbol_frequencies = np.bincount(id_to_symbol, frequencies, config.symbols) + 1e-30
    model = AttentionModel.untrained(config, symbol_frequencies, seed)

    sample_key = pmod(xxhash64(lit(seed), "row"), lit(1024)) / 1024
    n_partitions = train_df.rdd.getNumPartitions()
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    for (start, end), learning_rate in zip(
        pairwise((0, *_PHASE_ENDS)), _LEARNING_RATES
    ):
        # Short phases use fewer replicas, so each sees enough data to justify shuffling its weights.
        n_replicas = max(parallelism, math.ceil(n_partitions * end))
        phase_df = train_df.filter((start <= sample_key) & (sample_key < end)).coalesce(
            n_replicas
        )
        sums = _sum_task_vectors(phase_df, train_partition, 1 + len(model.weights))
        if sums[0]:
            model = model.with_weights((sums[1:] / sums[0]).astype(np.float32))
    return id_to_symbol, np.log(frequencies / symbol_frequencies[id_to_symbol]), model


def _assign_symbols(frequencies: np.ndarray, count: int) -> np.ndarray:
    """Give each frequent id its own symbol. The rest share the last few, round-robin by rank."""
    ranks = np.argsort(np.argsort(-frequencies, kind="stable"))
    n_shared = math.isqrt(count)
    return np.where(
        ranks < count - n_shared, ranks, count - 1 - ranks % n_shared
    ).astype(np.uint16)


def _sum_task_vectors(encoded: DataFrame, partition_fn, size: int) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's ids and sum the fixed-size vectors on executors."""

    def emit_nonzero(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    sums = (
        encoded.select("ids")
        .mapInArrow(emit_nonzero, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    vector = np.zeros(size)
    vector[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return vector
