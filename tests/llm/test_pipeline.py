"""Test the corpus pipeline end to end on sample documents with injected synthetic cases."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from ledgerloom.session import materialize_as_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sorted_rows, split_words


def test_each_stage_drops_injected_cases_and_keeps_clean_documents(spark, samples):
    folder = samples / "sf0.01"
    sample_docs, labels, benchmark = (
        pq.read_table(folder / f"{name}.parquet").to_pandas()
        for name in ("documents", "labels", "benchmark")
    )
    good_texts = (
        sample_docs.merge(labels)
        .query("quality == 1 and 2000 < n_chars < 5000")
        .text.unique()
    )
    # With its words reversed, a text still looks high quality but shares no passage with any other.
    clean_text, base_text = (
        " ".join(reversed(text.split(" "))) for text in good_texts[:2]
    )
    injected = {
        "quality": (-2, "BUY!! " * 300),
        "near_duplicates": (-3, clean_text + " End."),
        "decontamination": (-4, f"{base_text}\n{benchmark.text[0]}"),
    }
    edge_cases = [
        (None, clean_text),
        (-9, clean_text),
        *((5000, text, None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        *zip(sample_docs.doc_id, sample_docs.text, sample_docs.source),
        (-9, clean_text),
        *injected.values(),
        *edge_cases,
    ]
    docs = documents(spark, rows)

    *filter_stages, (_, last_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        before = set(docs.collect())
        result_df = materialize_as_parquet(stage(spark, docs, str(folder)))
        after = result_df.collect()
        assert result_df.columns == docs.columns and set(after) <= before
        if name in injected:
            assert injected[name][0] in {row.doc_id for row in before - set(after)}
            assert [row.doc_id for row in after].count(-9) == (
                2 if name == "quality" else 1
            )
            assert len(after) > 0.75 * len(before)
        docs = result_df

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (before, after)
    )
    assert abs(words_after / words_before - 1) < 0.05 and len(set(after)) < len(after)
    stored = last_stage(spark, docs, str(folder)).select("doc_id").collect()
    assert sorted_rows(stored) == sorted_rows((row.doc_id,) for row in after)


def test_empty_tables_pass_through_all_stages(spark, samples, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
