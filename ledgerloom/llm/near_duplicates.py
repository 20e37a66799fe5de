"""Near-duplicate detection with SetSketch: LSH banding, likelihood filtering, exact verification.

1. Sketch every document and collapse documents with identical shingle sets into one *node*.
2. Assign nodes that match on a whole band of registers to the same *bucket*.
3. Compare each node with the most central node of each of its buckets. This connects a cluster of
   any size with a linear number of comparisons.
4. The only pairs left are between a bucket's non-centre nodes, and they add nothing if those nodes
   are already in one connected component. Otherwise, :mod:`ledgerloom.llm.missed_links` finds all
   missing edges among them.

Bucket sizes are not capped, and every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from ledgerloom.llm import setsketch
from ledgerloom.llm.arrays import to_binary_array, to_list_array
from ledgerloom.llm.missed_links import missed_links
from ledgerloom.llm.shingles import SimilarityConfig, fingerprints, shingle_sets
from ledgerloom.llm.staging import select_id_and_text, row_struct
from ledgerloom.llm.words import iter_blocks
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.lookups import Lookup, lookup
from ledgerloom.session import materialize_as_parquet

_SKETCH_SCHEMA = "doc_id bigint, row_key bigint, fingerprint binary, n_shingles bigint, registers binary"
_SHINGLE_SET_SCHEMA = "row_key bigint, fingerprint binary, shingles array<bigint>"


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's ``doc_id``. Texts are compared in full. A text that is null or has no words
    matches nothing.

    Each row is matched on its own text, even if its id is duplicated. Null ids sort last, so
    ``component_id`` is null only if every id in the component is. Other columns are ignored, and
    empty input gives an empty result.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster of :func:`group_near_duplicates`.

    The row with the smallest id is kept, and is returned only once even if it has exact duplicates.
    """
    duplicate_keys = Lookup(
        _assign_components(docs, similarity)
        .groupBy("doc_id", "row_key", "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
        .select(struct("doc_id", "row_key").alias("key"), "is_first"),
        repeated=count_if("is_first"),
    )
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), _row_key())
    keyed_docs = docs.select(row_struct(), join_key.alias("key"))
    deduplicated = keyed_docs.join(duplicate_keys.joinable, "key", "anti")
    if duplicate_keys.measured["repeated"]:
        exact_duplicates = keyed_docs.join(
            duplicate_keys.joinable.filter("is_first"), "key", "semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = select_id_and_text(docs, _row_key())
    sketches = materialize_as_parquet(_compute_sketches(texts, similarity))
    nodes = materialize_as_parquet(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min(_dedup_sort_key()).alias("first"),
            any_value("registers").alias("registers"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _bucket_members(nodes, similarity)
    node_shingles = _with_shingle_sets(
        texts, nodes.join(members, "node", "semi"), similarity
    )

    pairs = materialize_as_parquet(_pairs_with_centres(members))
    edges = materialize_as_parquet(
        _verify_pairs(pairs.select("a", "b").distinct(), node_shingles, similarity)
    )
    non_centre_members = pairs.select("bucket", col("a").alias("node"))
    unresolved_nodes = _find_split_bucket_nodes(
        _with_component(non_centre_members, connected_components(edges))
    )
    components = connected_components(
        edges.union(
            missed_links(node_shingles.join(unresolved_nodes, "node"), similarity)
        )
    )

    clustered_nodes = _with_component(nodes, components)
    canonical_by_component = clustered_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    canonical_by_fingerprint = clustered_nodes.select("fingerprint", "component").join(
        lookup(canonical_by_component), "component"
    )
    canonical_key = coalesce("first", _dedup_sort_key())
    return sketches.join(canonical_by_fingerprint, "fingerprint", "left").withColumns(
        {
            "component_id": canonical_key["doc_id"],
            "is_first": canonical_key == _dedup_sort_key(),
        }
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            shingles, sizes = shingle_sets(block["text"], similarity.words)
            registers = setsketch.sketch(shingles, sizes)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "row_key": block["row_key"],
                    "fingerprint": fingerprints(shingles, sizes),
                    "n_shingles": sizes,
                    "registers": to_binary_array(
                        registers, np.full(len(block), setsketch.NUM_REGISTERS)
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _with_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``shingles`` to the given nodes, recomputed from one representative text per node."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            shingles, sizes = shingle_sets(block["text"], similarity.words)
            yield pa.record_batch(
                {
                    "row_key": block["row_key"],
                    "fingerprint": fingerprints(shingles, sizes),
                    "shingles": to_list_array(shingles.view(np.int64), sizes),
                }
            )

    nodes = materialize_as_parquet(nodes.select("*", "first.row_key").drop("first"))
    shingled = texts.join(
        lookup(nodes.select("row_key")), "row_key", "semi"
    ).mapInArrow(shingle_batches, _SHINGLE_SET_SCHEMA)
    return materialize_as_parquet(
        shingled.dropDuplicates(["fingerprint"])
        .join(nodes, "fingerprint")
        .select("node", "n_shingles", "registers", "shingles")
    )


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(bucket, node, bucket_size)`` for LSH buckets with more than one node."""
    width = setsketch.band_width(similarity.threshold)
    band = explode(sequence(lit(0), lit(setsketch.NUM_REGISTERS // width - 1)))
    bucket = xxhash64("band", substring("registers", col("band") * width + 1, width))
    banded = nodes.withColumn("band", band).select("node", bucket.alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return materialize_as_parquet(
        banded.join(lookup(bucket_sizes.filter("bucket_size > 1")), "bucket")
    )


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    """Return candidates ``(bucket, a, b)`` pairing a bucket's centre ``b`` with each other node ``a``.

    The centre is the node with the largest total bucket size over all bands, typically the original.
    """
    centrality = members.groupBy("node").agg(F.sum("bucket_size").alias("company"))
    centres = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(struct("company", "node"))["node"].alias("centre"))
    )
    return (
        members.join(lookup(centres), "bucket")
        .filter(col("node") != col("centre"))
        .select("bucket", col("node").alias("a"), col("centre").alias("b"))
    )


def _verify_pairs(
    pairs: DataFrame, node_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that meet the threshold, joining full sets only for those passing the sketch filter."""

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            suffixed = (col(column).alias(f"{column}_{side}") for column in columns)
            pairs = pairs.join(
                node_shingles.select(col("node").alias(side), *suffixed).hint("merge"),
                side,
            )
        return pairs

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimate = setsketch.JointEstimate(
                *(
                    setsketch.decode_registers(batch[f"registers_{side}"])
                    for side in "ab"
                ),
                *(batch[f"n_shingles_{side}"].to_numpy() for side in "ab"),
            )
            yield batch.select(["a", "b"]).filter(
                estimate.may_reach(similarity.threshold)
            )

    candidates = join_both_sides(pairs, "registers", "n_shingles").mapInArrow(
        filter_candidates, pairs.schema
    )
    intersection_size = size(array_intersect("shingles_a", "shingles_b")).cast("bigint")
    sizes = (size(f"shingles_{side}").cast("bigint") for side in "ab")
    return (
        join_both_sides(candidates, "shingles")
        .filter(similarity.links(intersection_size, *sizes))
        .select("a", "b")
    )


def _find_split_bucket_nodes(members: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for nodes in buckets that span multiple components."""
    is_split = F.min("component") < F.max("component")
    split_buckets = (
        members.groupBy("bucket").agg(is_split.alias("is_split")).filter("is_split")
    )
    return (
        members.join(lookup(split_buckets), "bucket", "semi")
        .select("node", "component")
        .distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    component_or_node = coalesce("component", "node")
    return df.join(components, "node", "left").withColumn(
        "component", component_or_node
    )


def _row_key() -> Column:
    """Hash the id and text to distinguish different texts that share a ``doc_id``."""
    return xxhash64(col("doc_id").cast("bigint"), col("text").cast("string")).alias(
        "row_key"
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
