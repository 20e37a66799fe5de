"""Test the named corpus queries on the sample tables against pure Python references."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.shingles import SimilarityConfig
from tests.llm.corpus import sorted_rows, split_words
from tests.llm.test_near_duplicates import reference_near_duplicates
from tests.llm.test_substrings import reference_passage_removal


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.001"


def read_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(folder / f"{table_name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def test_near_duplicate_groups(spark, folder):
    expected = reference_near_duplicates(
        read_rows(folder, "documents", "doc_id", "text"), SimilarityConfig(3, 0.85)
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    actual = queries.near_duplicate_groups(spark, folder).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_repeated_passages(spark, folder):
    expected = reference_passage_removal(
        read_rows(folder, "documents", "doc_id", "text"), 13
    )
    assert sorted_rows(
        queries.repeated_passages(spark, folder).collect()
    ) == sorted_rows(
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, _, text in expected
    )


def test_benchmark_leaks(spark, folder):
    benchmark_items = [
        " ".join(split_words(text))
        for (text,) in read_rows(folder, "benchmark", "text")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in read_rows(folder, "documents", "doc_id", "text")
        if any(item in " ".join(split_words(text)) for item in benchmark_items)
    }
    actual = queries.benchmark_leaks(spark, folder).collect()
    assert (
        contaminated_ids
        and {row.doc_id for row in actual if row.contaminated} == contaminated_ids
    )


def test_source_mix(spark, folder):
    plan = queries.source_mix(spark, folder).collect()
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.002
    )
    assert sampled_words.total() == pytest.approx(
        sum(row.size for row in plan), rel=0.001
    )


def test_archived_pages(spark, folder, tmp_path):
    pages = pq.read_table(folder / "pages.parquet").to_pylist()
    duplicates = [{**page, "page_id": -1 - page["page_id"]} for page in pages]
    pq.write_table(pa.Table.from_pylist(pages + duplicates), tmp_path / "pages.parquet")

    def make_expected_record(page_id, payload):
        is_revisit = page_id < 0 and len(payload) >= 1000
        type_and_ref = ("revisit", -1 - page_id) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
            None,
        )

    assert sorted_rows(
        queries.archived_pages(spark, tmp_path).collect()
    ) == sorted_rows(
        make_expected_record(page["page_id"], page["html"].encode())
        for page in pages + duplicates
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.quality_scores,
        queries.source_mix,
        queries.token_files,
        queries.archived_pages,
        queries.benchmark_leaks,
    ],
)
def test_empty_input_returns_empty_result(spark, folder, tmp_path, query):
    for name, row_limit in {
        "documents": 0,
        "pages": 0,
        "labels": None,
        "benchmark": None,
    }.items():
        table = pq.read_table(folder / f"{name}.parquet")
        pq.write_table(table.slice(0, row_limit), tmp_path / f"{name}.parquet")
    assert query(spark, tmp_path).collect() == []
