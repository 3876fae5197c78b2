from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.common.tokens import tokenizer_file
from footfall.llm.packing import (
    split_into_pieces,
    pack_sequences,
    assign_sequences,
    pack_sum_of_squares,
)
from tests.llm.corpus import make_documents_df
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_idx, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            yield doc_id, chunk_idx, start, end - start, bytes(ids[start:end])


def test_each_assignment_minimizes_sum_of_squared_gap_counts():
    rng, gaps = Random(0), []
    lengths = [rng.randint(1, 20) for _ in range(300)]

    def score_assignment(sequence_id, length):
        gap_counts = Counter(
            gap - length * (i == sequence_id) for i, gap in enumerate(gaps)
        )
        return (
            sum(count**2 for gap, count in gap_counts.items() if gap),
            gaps[sequence_id],
        )

    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), 20)
    ):
        candidate_scores = [
            score_assignment(i, length) for i, gap in enumerate(gaps) if gap >= length
        ]
        if candidate_scores:
            assert score_assignment(sequence_id, length) == min(candidate_scores)
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_longest_first_packing_has_under_one_percent_padding():
    lengths = np.sort(
        np.random.default_rng(0).lognormal(6, 1, 5000).astype(int) % 1024 + 1
    )[::-1]
    assert (
        pack_sum_of_squares(lengths, 1024)[0].max() + 1
    ) * 1024 < 1.01 * lengths.sum()


def test_edge_case_rows_are_chunked_and_packed_contiguously_with_multiple_pools(
    docs, rows, vocabulary
):
    assignments = assign_sequences(
        split_into_pieces(docs, vocabulary, 2, 500), 500, pool_size=100
    ).collect()
    actual = to_multiset(
        (row.doc_id, row.piece, row.start, row.length, row.ids) for row in assignments
    )
    assert actual == to_multiset(reference_chunks(rows, vocabulary, 500))
    sequence_lengths = Counter()
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 500


def test_packs_all_chunks_without_splitting_document_at_exact_capacity(
    spark, vocabulary
):
    rows = [(num_words, " a" * num_words) for num_words in (0, 2, 3, 7, 8, 15)]
    sequences = pack_sequences(
        make_documents_df(spark, rows), vocabulary, 2, 8
    ).collect()
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 8]))
    ]
    assert to_multiset(actual) == to_multiset(
        (chunk[0], chunk[-1]) for chunk in reference_chunks(rows, vocabulary, 8)
    )
    assert (len(actual), len(sequences)) == (8, 6)


def test_empty_input_returns_no_sequences(no_docs, vocabulary):
    assert pack_sequences(no_docs, vocabulary, 2, 8).collect() == []
