"""Named queries over a corpus directory. Each takes ``(spark, data_dir)`` and returns one DataFrame.

The directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each
as ``<table>.parquet``. Queries that write files use a new directory under ``spark.checkpoint.dir``.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    length,
    lit,
    log2,
    sha1,
    sha2,
)

from ledgerloom.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    substrings,
    token_store,
    warc_reader,
    warc_writer,
)
from ledgerloom.llm.shingles import SimilarityConfig
from ledgerloom.llm.subwords import vocabulary_path
from ledgerloom.session import materialize, new_work_folder
from ledgerloom.sources.files import without_wildcards

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)

_NUM_FOLDS = 5
_EOS_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(
        without_wildcards(f"{str(data_dir).rstrip('/')}/{table}.parquet")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, count=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        docs, SimilarityConfig(words=3, threshold=0.85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", _in_fold(0).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents")
    ranks_path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return language_model.score_documents(docs, _in_fold(1), ranks_path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus to ORC files and return each document's offset, length and checksum."""
    return stored_token_digests(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams found in earlier documents; return word counts and the cleaned text's hash."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), 13
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with 8 KiB segments and read each page's record back."""
    output_dir = new_work_folder(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    warc_writer.write_archives(
        pages, output_dir, warc_writer.ArchiveLayout(segment_bytes=8 << 10)
    )
    digests = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = warc_reader.read_archives(spark, output_dir).withColumns(digests)
    columns = ["page_id", *digests, "record_type", "refers_to", "problem"]
    record_metadata = materialize(records.select(*columns, "stated_digest"))
    return warc_reader.resolve_revisits(record_metadata, digests).select(*columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document is contaminated with a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a quality model with fold 0 held out, using the log2-binned character count as metadata."""
    num_chars = greatest(coalesce("n_chars", length("text")), lit(1))
    length_bin = floor(log2(num_chars))
    return quality.fit_quality_model(
        docs, labels.filter(~_in_fold(0)), metadata=[length_bin]
    )


def stored_token_digests(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the documents' token files, and read ``(doc_id, start, n_tokens, ids_crc32)`` back."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy(),
                batch["ids"].offsets.to_numpy(),
            )
            ids = ids.astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    output_dir = output_dir or new_work_folder(docs.sparkSession, "tokens")
    token_store.write_tokens(
        docs, output_dir, vocabulary_path("word_bpe_49k.json"), _EOS_ID
    )
    return token_store.read_tokens(docs.sparkSession, output_dir).mapInArrow(
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS).eqNullSafe(
        fold
    )
