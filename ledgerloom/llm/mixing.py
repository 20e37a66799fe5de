"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of blocks with equal word counts. Blocks (seats) are allocated to sources (parties)
by the highest quotients of target / (blocks allocated + 1/2), and each source's blocks are
allocated to its shards in the same way. A shard arranges its documents on a ring in a seeded order
and takes its quota of consecutive blocks from a seeded offset, wrapping around more than once when
its source is upsampled.

Each source is split into shards of a few thousand documents, so no task processes all of a large
source, and the source and shard tables stay on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.staging import row_struct
from ledgerloom.llm.words import word_count
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.operators.ordering import running
from ledgerloom.session import materialize, materialize_with_metrics

# Shrink blocks until the smallest target spans this many, which keeps rounding error near 0.1%.
_MIN_BLOCKS = 1000


@dataclass(frozen=True)
class MixConfig:
    """Target ``share`` times the corpus word count, using each word at most ``most_repeats`` times.

    A source's shortfall is redistributed among the other sources by weight.
    """

    share: float = 1.0
    most_repeats: int = 3
    largest_block: int = 2048
    docs_per_shard: int = 5000
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, copies, source, shard)`` for every row.

    ``weights`` has ``source`` and ``weight``; sources without a positive weight are excluded from
    the mix. ``taken`` counts the document's words in the selected blocks, including repeats. At most
    two documents per shard are partially covered; ``copies`` rounds ``taken`` to whole documents.

    Null is a valid source. Null or empty text has size 0 and is never selected. Duplicate rows and
    rows with a null id count as separate documents, and the result is deterministic regardless of
    partitioning. Extra columns are ignored, and empty input returns an empty result.
    """
    return _build_mix_plan(
        docs, weights, config, struct("doc_id", "source").alias("row")
    ).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "row.source",
        "shard",
    )


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row ``copies`` times, as computed by :func:`plan_mix`, preserving all columns."""
    return (
        _build_mix_plan(docs, weights, config, row_struct())
        .select("row", explode(array_repeat(lit(True), col("copies"))))
        .select("row.*")
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = running(
        sources, [], [isnull("source"), "source"], {"place": (F.sum, lit(1))}
    )
    weight = get(lit(list(map(float, cycle))), (col("place") - 1) % len(cycle))
    return ranked.select("source", weight.alias("weight"))


def apportion(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Allocate ``seats`` to each party by Sainte-Laguë, breaking ties by ascending ``party_col``.

    Each row has a party's positive ``votes`` and its group's ``all_votes``, ``all_seats`` and
    ``all_parties``. Rounding changes an allocation by at most half a seat, which bounds the last
    winning quotient. Seats above the upper bound are guaranteed, so only about two per party need
    ranking, regardless of the group's total.
    """

    def rounded_quota(total_seats: Column) -> Column:
        return floor(
            greatest(total_seats, lit(0)) * (col("votes") / col("all_votes")) + 0.5
        )

    slack = col("all_parties") / 2 + 1
    min_seats, max_seats = (
        rounded_quota(col("all_seats") + sign * slack) for sign in (-1, 1)
    )
    # A party's first claim covers all its guaranteed seats; each later claim is one contested seat.
    claims = parties.select(
        "*", posexplode(sequence(min_seats, max_seats)).alias("claim", "seat")
    )
    is_contested = col("claim") > 0
    claimed_seats = when(is_contested, 1).otherwise(col("seat"))
    by_quotient = [is_contested, -col("votes") / (col("seat") - 0.5), party_col]
    return (
        running(claims, group_cols, by_quotient, {"filled": (F.sum, claimed_seats)})
        .filter(col("filled") <= col("all_seats"))
        .groupBy(*parties.columns)
        .agg(F.max("seat").alias("seats"))
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig, row: Column
) -> DataFrame:
    shard_counts = docs.groupBy(_source_join_key()).agg(
        ceil(count("*") / config.docs_per_shard).alias("shards")
    )
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text").alias("lot")
    sharded = (
        docs.select(
            row, _source_join_key(), doc_hash, word_count(col("text")).alias("size")
        )
        .join(lookup(shard_counts), "source_key")
        .withColumn("shard", pmod("lot", "shards"))
    )
    shard_keys = ["source_key", "shard"]
    shards = materialize(
        sharded.groupBy(*shard_keys).agg(F.sum("size").alias("shard_size"))
    )
    sources = _compute_source_targets(shards, weights, config)

    running_window = (
        Window.partitionBy(*shard_keys)
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    taken = coalesce(
        _words_covered(col("run_end")) - _words_covered(col("run_start")), lit(0)
    )
    copies = coalesce(F.round(try_divide("taken", "size")), lit(0)).cast("int")
    return (
        sharded.withColumn("offset", F.sum("size").over(running_window) - col("size"))
        .join(lookup(_select_shard_ranges(shards, sources, config)), shard_keys, "left")
        .join(sources.joinable, "source_key")
        .withColumn("taken", taken)
        .withColumn("copies", copies)
    )


def _compute_source_targets(
    shards: DataFrame, weights: DataFrame, config: MixConfig
) -> Lookup:
    """Compute each source's ``target`` by scaling all weights to fill the mix, capped at capacity."""
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        shards.groupBy("source_key")
        .agg(
            F.sum("shard_size").alias("source_size"), count("*").alias("source_shards")
        )
        .join(source_weights, "source_key", "left")
        .withColumn("weight", greatest("weight", lit(0.0))),
        words=F.sum("source_size"),
    )
    target_words = config.share * (metrics["words"] or 0)
    capacity = col("source_size") * float(config.most_repeats)

    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * scale >= capacity
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (target_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped

    positive_target = nullif("target", lit(0.0))
    return Lookup(
        sources.withColumn("target", least(col("weight") * scale, capacity)),
        words=coalesce(F.sum("target"), lit(0.0)),
        smallest=coalesce(F.min(positive_target), lit(0.0)),
        sources=count(positive_target),
    )


def _select_shard_ranges(
    shards: DataFrame, sources: Lookup, config: MixConfig
) -> DataFrame:
    """Return the start and end word offsets of the selected blocks on each shard's ring."""
    metrics = sources.measured
    block_size = max(
        1, min(config.largest_block, int(metrics["smallest"] // _MIN_BLOCKS))
    )
    source_votes = sources.rows.filter(col("target") > 0).withColumns(
        {
            "votes": col("target"),
            "all_votes": lit(metrics["words"]),
            "all_seats": lit(round(metrics["words"] / block_size)),
            "all_parties": lit(metrics["sources"]),
        }
    )
    source_quotas = apportion(source_votes, [], "source_key").select(
        "source_key",
        col("source_size").alias("all_votes"),
        col("seats").alias("all_seats"),
        col("source_shards").alias("all_parties"),
    )
    size = col("shard_size")
    shard_votes = (
        shards.filter(size > 0)
        .withColumn("votes", size)
        .join(lookup(source_quotas), "source_key")
    )
    shard_hash = xxhash64(lit(config.seed), "source_key", "shard")
    first_block = pmod(shard_hash, ceil(size / block_size))
    n_words = least(col("seats") * block_size, size * config.most_repeats)
    return apportion(shard_votes, ["source_key"], "shard").select(
        "source_key",
        "shard",
        "shard_size",
        (first_block * block_size).alias("run_start"),
        (first_block * block_size + n_words).alias("run_end"),
    )


def _words_covered(position: Column) -> Column:
    """Count a document's words in ``[0, position)`` on its shard's ring, including wraparounds."""
    remainder = position % col("shard_size")
    full_passes = ((position - remainder) / col("shard_size")).cast("bigint")
    size = col("size")
    return full_passes * size + least(size, greatest(remainder - col("offset"), lit(0)))


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")
