"""Detect benchmark passages in training documents, allowing for a few word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, 2002). Document seeds are joined to benchmark seeds, and the window around each hit is
then verified word by word. The masks are validated to be lossless: wherever the allowed
substitutions fall in a window, at least one mask placement avoids them all.

Everything here runs in the JVM. Seeds are built from deduplicated benchmark windows, so a phrase
shared by many items is searched for once, and duplicate documents are verified once.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.staging import row_struct
from ledgerloom.operators.frames import with_computed
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.session import materialize

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Caps the bitmap at about a million (slot, bits) rows, or 67 million bits.
_BITMAP_SLOT_BITS = 20


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``window`` consecutive words of an item, at most ``substitutions`` changed.

    Words are lowercased runs of letters and digits. An item shorter than the window must match
    exactly and in full. Items shorter than the first mask are skipped as inconclusive.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")

    def __post_init__(self):
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}"
                )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_id, n_leaked, leaked)`` for every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. ``leaked`` holds the zero-based, end-exclusive spans
    of the ``n_leaked`` words in matching windows. ``item_id`` is the smallest id among the items
    with a matching window.

    Rows are matched on their full text only, so null ids, duplicate ids and duplicate rows need no
    special handling. Null and empty texts are clean and match nothing, and with an empty benchmark
    all rows are clean. Extra columns are ignored, and empty input returns an empty result.
    """

    def span_boundaries(step: int) -> Column:
        return F.filter(
            leaked, lambda pos, i: ~get(leaked, i + step).eqNullSafe(pos + step)
        )

    def to_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    leaked = coalesce("leaked", array().cast("array<int>"))
    return (
        docs.select("doc_id", _text_hash())
        .join(
            lookup(_find_contaminated_texts(docs, benchmark, config)),
            "text_key",
            "left",
        )
        .select(
            "doc_id",
            isnotnull("leaked").alias("contaminated"),
            "item_id",
            size(leaked).cast("bigint").alias("n_leaked"),
            zip_with(span_boundaries(-1), span_boundaries(1), to_span).alias("leaked"),
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    leaked_keys = lookup(
        _find_contaminated_texts(docs, benchmark, config).select("text_key")
    )
    return (
        docs.select(row_struct(), _text_hash())
        .join(leaked_keys, "text_key", "anti")
        .select("row.*")
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    windows = Lookup(_windows(benchmark, config))
    benchmark_seeds = Lookup(
        _spaced_seeds(windows.rows, config, "window_id").withColumnRenamed(
            "at", "shift"
        )
    )
    texts = docs.select(_text_hash(), "text")
    doc_seeds = _spaced_seeds(
        with_computed(texts, ["text_key"], words=_words()), config, "text_key"
    )
    hits = materialize(
        _prefilter_seeds(doc_seeds, benchmark_seeds.rows)
        .join(benchmark_seeds.joinable, "seed")
        .select("text_key", "window_id", (col("at") - col("shift")).alias("start"))
        .filter(col("start") >= 0)
        .distinct()
    )

    candidates = texts.join(
        lookup(hits.select("text_key").distinct()), "text_key", "semi"
    )
    candidates = with_computed(
        candidates.dropDuplicates(["text_key"]), ["text_key"], own=_words()
    )
    start, length = col("start"), size("words")
    mismatches = size(F.filter("words", lambda word, i: word != get("own", start + i)))
    max_mismatches = when(length == config.window, config.substitutions).otherwise(0)
    return (
        hits.join(windows.joinable, "window_id")
        .join(candidates.hint("merge"), "text_key")
        .filter((start + length <= size("own")) & (mismatches <= max_mismatches))
        .select(
            "text_key",
            "item_id",
            explode(sequence(start, start + length - 1)).alias("at"),
        )
        .groupBy("text_key")
        .agg(
            F.min("item_id").alias("item_id"),
            sort_array(collect_set("at")).alias("leaked"),
        )
    )


def _windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the distinct benchmark windows, each with the smallest ``item_id`` containing it."""
    last_start = greatest(size("words") - config.window + 1, lit(1))
    return (
        with_computed(benchmark, ["item_id"], words=_words())
        .filter(size("words") >= len(config.masks[0]))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .groupBy(F.slice("words", col("start"), config.window).alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("window_id", monotonically_increasing_id())
    )


def _spaced_seeds(
    sequences: DataFrame, config: OverlapConfig, key_col: str
) -> DataFrame:
    """Return ``(key_col, at, seed)`` for each mask at each position in ``words`` where it fits."""
    pos = col("at")
    seeds = [
        when(
            pos + len(mask) <= size("words"),
            xxhash64(
                lit(mask_id),
                *(get("words", pos + offset) for offset in _mask_positions(mask)),
            ),
        )
        for mask_id, mask in enumerate(config.masks)
    ]
    return (
        sequences.withColumn("at", explode(sequence(lit(0), size("words"))))
        .select(key_col, "at", stack(lit(len(seeds)), *seeds).alias("seed"))
        .filter(isnotnull("seed"))
    )


def _prefilter_seeds(doc_seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Drop nearly all seeds absent from ``benchmark_seeds``, using a bitmap of bounded size.

    If the benchmark is too large to broadcast, only the few remaining seeds are shuffled.
    """
    seed = col("seed")
    slot = shiftrightunsigned(seed, 64 - _BITMAP_SLOT_BITS)
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), seed.bitwiseAND(63).cast("int")
    )
    bitmap = benchmark_seeds.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    return (
        doc_seeds.withColumn("slot", slot)
        .join(broadcast(bitmap), "slot")
        .filter(col("bits").bitwiseAND(bit) != 0)
        .drop("slot", "bits")
    )


def _words() -> Column:
    return regexp_extract_all(lower(coalesce("text", lit(""))), lit(_TOKEN_PATTERN), 0)


def _text_hash() -> Column:
    """Return a 128-bit hash of ``text`` for use as a join key."""
    hashes = (F.hex(xxhash64(lit(salt), "text")) for salt in range(2))
    return concat_ws(":", *hashes).alias("text_key")
