"""Corpus pipeline that filters, deduplicates, decontaminates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage but the last returns rows of ``docs`` with all columns unchanged,
regardless of their names, and every stage accepts empty input. Text is never truncated, and null
text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import decontamination, mixing, near_duplicates, quality, queries
from ledgerloom.session import materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop the rows it rejects.

    All rows are kept if there are no labels. Scores do not depend on ids, so duplicate rows are
    kept or dropped together.
    """
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping one row with the lowest id.

    Null ids sort last. Texts with no words are not treated as duplicates of each other.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark passage, regardless of its id."""
    return decontamination.drop_leaks(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows until each source has its target share of the word count.

    A null source counts as its own source. Rows with no words contribute nothing and are dropped.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids and return their locations. Duplicates are kept; null ids sort last."""
    return queries.stored_token_digests(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Token files are written to ``token_dir``, by default a new directory in ``spark.checkpoint.dir``.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *selection_stages, write_stage = (stage for _, stage in STAGES)
    for stage in selection_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, token_dir)
