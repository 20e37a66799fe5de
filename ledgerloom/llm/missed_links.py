"""Find links between components that were missed by comparing nodes only with bucket centres.

A bucket can be large without containing any link, such as when many short texts quote one passage.
Nodes are therefore pruned first with a lossless filter: two sets can be linked only if they share
one of their rarest shingles (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Nodes of
different components that are connected by such shingles form a *neighbourhood*.

A neighbourhood is split into chunks of bounded size, and each task processes a pair of chunks. It
runs the usual LSH banding, estimation and verification, skips pairs that are already connected, and
returns fewer links than it has input nodes. The largest component gets dedicated chunks that are
never compared with each other, so a huge duplicate cluster with a few near misses takes linear time.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm import setsketch
from ledgerloom.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from ledgerloom.llm.shingles import SimilarityConfig
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.lookups import lookup
from ledgerloom.session import materialize_as_parquet

_SHINGLES_PER_CHUNK = 400_000
# The registers of this many pairs take 4 MiB.
_PAIR_BATCH_SIZE = 8192


def missed_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough links ``(a, b)`` to connect all components with a similar pair between them.

    ``sets`` has ``node``, ``component``, ``n_shingles``, ``registers`` and ``shingles``.
    """

    def link_chunks(rows: pa.Table) -> pa.Table:
        return _find_connecting_edges(rows, similarity)

    sets = materialize_as_parquet(sets)
    chunked = _assign_chunks(sets.join(_build_neighbourhoods(sets, similarity), "node"))
    return (
        chunked.withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .groupBy("neighbourhood", "low", "high")
        .applyInArrow(link_chunks, "a bigint, b bigint")
    )


def _assign_chunks(sets: DataFrame) -> DataFrame:
    """Assign each node a ``chunk``, to be compared with the first ``partners`` chunks.

    The chunks of the largest component are numbered last.
    """
    volume = col("volume")
    largest = F.max(struct("volume", "component"))
    layouts = (
        sets.groupBy("neighbourhood", "component")
        .agg(F.sum(col("n_shingles") + setsketch.NUM_REGISTERS).alias("volume"))
        .groupBy("neighbourhood")
        .agg(
            largest["component"].alias("largest"),
            ceil(F.max(volume) / _SHINGLES_PER_CHUNK).alias("own_chunks"),
            ceil((F.sum(volume) - F.max(volume)) / _SHINGLES_PER_CHUNK).alias(
                "other_chunks"
            ),
        )
    )
    n_largest = col("own_chunks")
    n_other = col("other_chunks")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    return sets.join(lookup(layouts), "neighbourhood").withColumns(
        {
            "chunk": when(in_largest, n_other + pmod(node_hash, n_largest)).otherwise(
                pmod(node_hash, n_other)
            ),
            "partners": when(in_largest, n_other).otherwise(n_other + n_largest),
        }
    )


def _build_neighbourhoods(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group nodes by shared prefix shingles, ordering shingles by ascending component count."""
    postings = sets.select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    component_counts = postings.groupBy("shingle").agg(
        count_distinct("component").alias("spread")
    )
    most_common_first = Window.partitionBy("node").orderBy(
        desc("spread"), desc("shingle")
    )
    min_overlap = col("n_shingles") * similarity.threshold - 1e-6
    prefixes = materialize_as_parquet(
        postings.join(lookup(component_counts.filter("spread > 1")), "shingle")
        .withColumn("from_end", row_number().over(most_common_first))
        .filter(col("from_end") >= min_overlap)
        .select("shingle", "node", "component")
    )
    shared_shingles = (
        prefixes.groupBy("shingle")
        .agg(
            F.min("node").alias("b"),
            (F.min("component") < F.max("component")).alias("is_split"),
        )
        .filter("is_split")
    )
    edges = prefixes.join(lookup(shared_shingles), "shingle").select(
        col("node").alias("a"), "b"
    )
    return connected_components(edges).toDF("node", "neighbourhood")


def _find_connecting_edges(rows: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    nodes, sizes, chunk, other_chunk = (
        rows[name].to_numpy() for name in ("node", "n_shingles", "chunk", "other")
    )
    component = rows["component"].to_numpy().copy()
    registers = setsketch.decode_registers(rows["registers"])
    bands = _band_keys(registers, setsketch.band_width(similarity.threshold))
    distinct, shingles = np.unique(
        pc.list_flatten(rows["shingles"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    in_row = np.zeros(len(distinct), bool)

    def count_overlap(row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_row[row_shingles] = True
        is_shared = in_row[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_row[row_shingles] = False
        return np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )

    def find_candidates(row: int) -> np.ndarray:
        candidates = np.flatnonzero(
            (component[:row] != component[row]) & (chunk[:row] == other_chunk[row])
        )
        return candidates[(bands[candidates] == bands[row]).any(axis=1)]

    def iter_likely_matches() -> Iterator[tuple[int, np.ndarray]]:
        """Filter candidates by estimated similarity, batching rows to amortize per-call overhead."""
        for batch in batched(range(len(rows)), max(_PAIR_BATCH_SIZE // len(rows), 1)):
            per_row = [find_candidates(row) for row in batch]
            a = np.repeat(batch, list(map(len, per_row)))
            b = np.concatenate(per_row)
            if not len(a):
                continue
            estimate = setsketch.JointEstimate(
                registers[a], registers[b], sizes[a], sizes[b]
            )
            is_likely = estimate.may_reach(similarity.threshold)
            for row in np.unique(a[is_likely]):
                yield row, b[is_likely & (a == row)]

    links = []
    for row, candidates in iter_likely_matches():
        candidates = candidates[component[candidates] != component[row]]
        is_link = similarity.links(
            count_overlap(row, candidates), sizes[row], sizes[candidates]
        )
        merged, first_indices = np.unique(
            component[candidates[is_link]], return_index=True
        )
        component[np.isin(component, merged)] = component[row]
        links += [
            (nodes[row], node) for node in nodes[candidates[is_link][first_indices]]
        ]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    n_bands = setsketch.NUM_REGISTERS // width
    keys = np.zeros((len(registers), n_bands), np.uint64)
    for offset in range(width):
        keys = mix64(keys ^ registers[:, offset : n_bands * width : width])
    return keys
