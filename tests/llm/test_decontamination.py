from random import Random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.cgk import (
    EditIndex,
    RandomWalks,
    passage_distance,
    apply_random_edits,
)
from footfall.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
    hash_normalized_words,
)
from footfall.sources.tables import table_from_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, prose
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for column, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (item_word != text_word),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_passage_distance_matches_reference_implementation():
    rng = np.random.default_rng(0)
    for _ in range(100):
        item, text = (rng.integers(3, size=rng.integers(12)) for _ in range(2))
        assert passage_distance(item, text) == reference_edit_distance(item, text)


def test_embedding_separates_near_duplicates_from_unrelated_items():
    rng = np.random.default_rng(0)
    item, unrelated_item = rng.integers(1, 2**63, (2, 100)).astype(np.uint64)
    words = np.concatenate([item, np.delete(item, 3), unrelated_item])
    embeddings = RandomWalks(64, rng).embed(
        words, np.array([0, 100, 199]), np.array([100, 199, 299]), steps=170
    )
    assert (embeddings[:, 0] != embeddings[:, 1]).mean() < 0.3
    assert (embeddings[:, 0] != embeddings[:, 2]).mean() > 0.99


@pytest.mark.parametrize("max_edit_share", [0, 0.1, 0.2, 0.3])
def test_search_meets_target_recall_without_false_positives(max_edit_share):
    rng, np_rng = Random(0), np.random.default_rng(5)
    words, offsets = hash_normalized_words(
        pa.array([prose(rng, rng.randint(10, 80)) for _ in range(20)])
    )
    items, texts = np.split(words, offsets[1:-1]), []
    for item in items * 6:
        prefix, suffix = (
            hash_normalized_words(pa.array([prose(rng, rng.choice([0, 30]))]))[0]
            for _ in range(2)
        )
        num_edits = int(len(item) * max_edit_share) + rng.choice([0, 0, 0, 2])
        texts.append(
            np.concatenate(
                [prefix, apply_random_edits(item, num_edits, np_rng), suffix]
            )
        )
    ground_truth = {
        (text_idx, item_idx, distance)
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (distance := passage_distance(item, text)) <= len(item) * max_edit_share
    }
    index = EditIndex(words, offsets, max_edit_share, target_recall=0.95)
    matches = set(index.search(np.concatenate(texts), np.cumsum([0, *map(len, texts)])))
    assert matches <= ground_truth
    assert len(matches) >= 0.95 * len(ground_truth) > 60


@pytest.fixture(scope="module")
def planted(spark):
    rng = Random(3)
    question = " ".join(f"q{i}é" for i in range(20))
    other_item = prose(rng, 70)
    items = [
        (1, question),
        (1, question),
        (2, other_item),
        (None, "Pi"),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    words = question.split()
    # Documents containing deliberately modified copies of the benchmark items.
    cases = [
        (1, question, [(1, 0)]),
        (1, question, [(1, 0)]),
        (1, prose(rng, 100), []),
        (None, "«" + ",\n".join(words).upper() + "»", [(1, 0)]),
        (3, f"{prose(rng, 30_000)} {other_item} {question}", [(1, 0), (2, 0)]),
        (
            4,
            " ".join("new" if i % 5 == 2 else word for i, word in enumerate(words)),
            [(1, 4)],
        ),
        (
            5,
            " ".join("new" if i % 4 == 2 else word for i, word in enumerate(words)),
            [],
        ),
        (6, " ".join(words[:10]), []),
        (7, " ".join(words[10:]), []),
        (8, "pi", [(None, 0)]),
        (9, None, []),
        (10, "", []),
        (11, " ".join(words[-13:]), [(1, None)]),
    ]
    return (
        make_documents_df(spark, [case[:2] for case in cases]),
        table_from_rows(spark, items, ITEMS_SCHEMA),
        cases,
    )


def test_finds_contamination_within_edit_threshold_across_benchmark_blocks(planted):
    docs_df, benchmark_df, cases = planted
    actual = find_contamination(
        docs_df, benchmark_df, MatchConfig(block_bytes=1000)
    ).collect()
    assert to_multiset(
        (*row[:2], *map(tuple, row.matches)) for row in actual
    ) == to_multiset((doc_id, bool(matches), *matches) for doc_id, _, matches in cases)


def test_only_contaminated_rows_are_dropped(planted):
    docs_df, benchmark_df, cases = planted
    expected = [
        (doc_id, text, None, *CONFLICTING_COLUMNS[1:])
        for doc_id, text, matches in cases
        if not matches
    ]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        expected
    )


def test_matches_any_16_word_excerpt_and_13_word_prefix_or_suffix():
    rng = Random(0)
    words = [f"w{i}" for i in range(43)]
    spans = [
        (start, start + length)
        for length in (12, 13, 16)
        for start in range(len(words) - length + 1)
    ]
    texts = pa.array(
        [
            f"{prose(rng, 9)} {' '.join(words[start:end])} {prose(rng, 9)}"
            for start, end in spans
        ]
    )
    items = pa.array([prose(rng, 5), None, " ".join(words)])

    matches = BenchmarkIndex(items, MatchConfig()).search(texts)
    assert {(item_idx, distance) for (_, item_idx), distance in matches.items()} == {
        (2, None)
    }
    matched_spans = {spans[text_idx] for text_idx, _ in matches}
    assert matched_spans >= {
        (0, 13),
        (30, 43),
        *((start, end) for start, end in spans if end - start == 16),
    }
    assert min(end - start for start, end in matched_spans) == 13
    assert BenchmarkIndex(items, MatchConfig(excerpt_words=None)).search(texts) == {}


def test_handles_empty_corpus_or_benchmark(planted, no_docs):
    docs_df, benchmark_df, cases = planted
    assert find_contamination(no_docs, benchmark_df).collect() == []
    assert [
        row.contaminated
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [False] * len(cases)


def test_long_item_matches_with_clustered_edits_but_not_partial_overlap():
    item, noise = (
        np.random.default_rng(0).integers(1, 2**63, (2, 2000)).astype(np.uint64)
    )
    texts = [
        np.concatenate([noise[:400], item[400:]]),
        np.concatenate([noise, item[:1500]]),
    ]
    index = EditIndex(item, np.array([0, 2000]), max_edit_share=0.2, target_recall=0.99)
    assert list(index.search(np.concatenate(texts), np.array([0, 2000, 5500]))) == [
        (0, 0, 400)
    ]
