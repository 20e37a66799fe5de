"""Store a tokenized corpus in ORC files, sorted by ascending ``doc_id``.

ORC stores each stripe's token ids as one run-length encoded integer stream, and stripes are read in
parallel. Because documents are sorted, min/max statistics on ``doc_id`` let a lookup skip nearly
all files, stripes and row groups. The Bloom filter on ``doc_id`` also prunes those whose range
covers the requested id but that do not contain it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from ledgerloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
)
from ledgerloom.llm.staging import select_id_and_text
from ledgerloom.llm.subwords import (
    Encoded,
    SharedVocabulary,
    TextEncoder,
    open_tokenizer,
    append_eos,
)
from ledgerloom.llm.words import iter_blocks
from ledgerloom.operators.lookups import lookup
from ledgerloom.sources.files import without_wildcards

# One shard per task. Offsets are shard-relative because a task cannot know earlier shards' sizes.
_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_BLOCK_BYTES = 4 << 20


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    stripe_bytes: int = 32 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id`` and write the ids to a new directory.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Null or empty text yields only the EOS
    token. Every row is written: rows with the same ``doc_id`` are ordered by text hash, and null
    ids sort last. Empty input produces an empty store. Other columns are ignored.
    """
    vocabulary = SharedVocabulary(docs.sparkSession, tokenizer_path, open_tokenizer)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block in iter_blocks(batches, size=_BLOCK_BYTES):
            ids, lengths = _encode_runs(vocabulary.opened(), block["text"], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": np.full(
                        len(block), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_shard": tokens_written + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": to_list_array(ids, lengths),
                }
            )
            tokens_written += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    (
        select_id_and_text(docs, xxhash64("text").alias("text_hash"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(encode_shard, _TOKEN_SCHEMA)
        .write.options(**orc_options)
        .orc(output_dir)
    )


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Token ids are not shuffled as long as
    the shard offsets are small enough to broadcast.
    """
    tokens_df = spark.read.schema(_TOKEN_SCHEMA).orc(without_wildcards(input_dir))
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets_df = (
        tokens_df.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "shard",
            coalesce(F.sum("size").over(preceding_shards), lit(0)).alias("start"),
        )
    )
    return tokens_df.join(lookup(shard_offsets_df), "shard").select(
        "doc_id",
        (col("start") + col("start_in_shard")).alias("start"),
        "n_tokens",
        "ids",
    )


def _encode_runs(encode: TextEncoder, texts: pa.Array, eos_id: int) -> Encoded:
    """Encode all texts, tokenizing consecutive duplicates (e.g. from upsampling) only once."""
    texts = texts.fill_null("")
    is_run_start = np.append(True, pc.not_equal(texts[1:], texts[:-1]))
    encoded = append_eos(encode(texts.filter(is_run_start)), eos_id, np.int32)
    if is_run_start.all():
        return encoded
    return from_binary_array(
        to_binary_array(*encoded).take(np.cumsum(is_run_start) - 1), np.int32
    )
