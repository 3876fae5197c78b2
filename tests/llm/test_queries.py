"""Tests for the predefined LLM queries on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import pytest

from footfall.llm import queries
from footfall.llm.common.tokens import tokenizer_file
from footfall.sources.tables import read_table
from tests.llm.test_packing import reference_chunks
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    return sorted(
        map(
            tuple,
            read_table(spark, small_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )


def test_line_window_dedup_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.line_window_dedup(spark, medium_dir),
        medium_dir,
        queries.LINE_WINDOW_DEDUP_SQL,
    )


def test_fingerprints_are_formatted_as_hex(spark, small_dir, sample):
    actual_df = queries.simhash_components(spark, small_dir).select(
        "doc_id", "fingerprint"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text in sample
    )


def test_token_store_reports_document_offsets_and_checksums(spark, small_dir, sample):
    doc_ids, _, _, lengths, token_ids = zip(
        *reference_chunks(sample, tokenizer_file(queries.STORE_TOKENIZER), 2**31)
    )
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, token_ids)
    )
    assert to_multiset(queries.rans_token_store(spark, small_dir)) == to_multiset(
        expected
    )


def test_contamination_reports_all_exact_benchmark_matches(spark, medium_dir):
    items = [
        row.text.lower() for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = read_table(spark, medium_dir, "documents").collect()
    contaminated_ids = {
        row.doc_id for row in docs if any(item in row.text.lower() for item in items)
    }
    actual = queries.benchmark_contamination(spark, medium_dir).collect()
    assert contaminated_ids and contaminated_ids <= {
        row.doc_id for row in actual if row.least_edits == 0
    }
    assert len(actual) == len(docs) > 10 * sum(row.contaminated for row in actual)


def test_substring_dedup_hashes_whitespace_normalized_text(spark, tmp_path):
    words = [f"w{i}" for i in range(20)]
    rows = [
        (1, "\n".join(words)),
        (2, f"\t a \r\n{' '.join(words)}\x0bé\u00a0 "),
        (3, None),
        (4, ""),
    ]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = (
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_substring_dedup(rows, 20)
    )
    assert to_multiset(
        queries.doubling_substring_dedup(spark, str(tmp_path)).drop("longest_repeat")
    ) == to_multiset(expected)
