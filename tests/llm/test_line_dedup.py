import pytest

from footfall.llm.line_dedup import remove_repeated_lines
from footfall.sources.tables import table_from_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    sort_documents,
    words_of,
)
from tests.support import to_multiset


def reference_line_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sort_documents(rows):
        lines = [] if text is None else text.split("\n")
        non_blank_indices, removed_indices = [
            i for i, line in enumerate(lines) if words_of(line)
        ], set()
        for start in range(len(non_blank_indices) - window_size + 1):
            window_indices = non_blank_indices[start : start + window_size]
            window_lines = tuple(lines[i] for i in window_indices)
            if window_lines in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window_lines)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, (
            None if text is None else deduped_text
        ), None, *CONFLICTING_COLUMNS[1:], len(lines), len(removed_indices)


@pytest.mark.parametrize("window", [1, 3])
def test_matches_reference_on_edge_cases_and_preserves_other_columns(
    docs, rows, window
):
    assert to_multiset(remove_repeated_lines(docs, window)) == to_multiset(
        reference_line_dedup(rows, window)
    )


def test_merges_overlapping_windows_and_ignores_two_line_matches(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\nc\nd\ny",
        "a\nb\nz\nc\nd",
        "\na\n\nb\nc\n",
        "a\nb\nc ",
    ]
    deduped_df = remove_repeated_lines(
        table_from_rows(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )
    assert [row.text for row in sorted(deduped_df.collect())] == [
        texts[0],
        "x\ny",
        texts[2],
        "\n",
        texts[4],
    ]


def test_scales_to_document_with_many_lines(spark):
    lines = [f"line {i}" for i in range(40_000)]
    long_doc_df = table_from_rows(
        spark, [(1, "\n".join(lines * 2))], DOCUMENTS_SCHEMA
    ).repartition(1)
    deduped_df = remove_repeated_lines(long_doc_df).filter(
        "n_removed_lines > 0 AND text != ''"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(1, "\n".join(lines), 80_000, 40_000)]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
