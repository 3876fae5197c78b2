from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from footfall.llm.common.parcels import ShuffleRouter
from footfall.llm.substring_dedup import _Level, remove_repeated_substrings
from footfall.sources.tables import table_from_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    sort_documents,
    prose,
    words_of,
)
from tests.support import to_multiset


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def reference_substring_dedup(rows, length):
    """Yield each document's ID, word count, removed word count and deduplicated text."""
    seen = set()
    for doc_id, text in sort_documents(rows):
        words, removed = words_of(text), set()
        for start, window in enumerate(sliding_windows(words, length)):
            if window in seen:
                removed.update(range(start, start + length))
            seen.add(window)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def summary(deduped_rows):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in deduped_rows
    )


def test_edge_case_rows_match_brute_force_across_many_buckets(spark, rows):
    rows = [row for row in rows if len(row[1] or "") < 10_000] + [
        (500, prose(Random(9), 20_000))
    ]
    deduped_rows = remove_repeated_substrings(
        make_documents_df(spark, rows), task_bytes=4000
    ).collect()
    assert summary(deduped_rows) == to_multiset(reference_substring_dedup(rows, 20))
    assert {(row.id, row["copy"], row.later) for row in deduped_rows} == {
        (None, "copy", "later")
    }
    assert sum(row.text is None for row in deduped_rows) == sum(
        text is None for _, text in rows
    )


@pytest.mark.parametrize("length", [1, 7])
def test_doubling_finds_longest_overlapping_repeats_with_two_word_vocabulary(
    spark, length
):
    rng = Random(length)
    texts = [
        rng.choices("ab", k=rng.randrange(14 if length == 1 else 40)) for _ in range(30)
    ]
    texts += texts[:5]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    deduped_rows = remove_repeated_substrings(
        table_from_rows(spark, rows, DOCUMENTS_SCHEMA), length, task_bytes=300
    ).collect()
    assert summary(deduped_rows) == to_multiset(reference_substring_dedup(rows, length))

    windows_by_doc = [
        [
            window
            for level in range(6)
            for window in sliding_windows(words, length << level)
        ]
        for words in texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    longest = [
        max((len(window) for window in windows if counts[window] > 1), default=0)
        for windows in windows_by_doc
    ]
    assert [row.longest_repeat for row in sorted(deduped_rows)] == longest


def test_multi_hop_shuffle_matches_brute_force(spark, rows):
    rows = [row for row in rows if len(row[1] or "") < 10_000]
    assert (
        ShuffleRouter.covering(sum(len(text or "") for _, text in rows) // 2000, 4).hops
        == 3
    )
    deduped_rows = remove_repeated_substrings(
        make_documents_df(spark, rows), 50, task_bytes=2000, fan_out=4
    ).collect()
    assert summary(deduped_rows) == to_multiset(reference_substring_dedup(rows, 50))


def test_window_shared_by_all_batches_causes_no_skew_at_any_hop():
    rng = Random(0)
    level = _Level(20, 40, ShuffleRouter(base=8, hops=3), "<u8")
    shared_text = prose(rng, 20)

    def emit_windows(batch_id):
        columns = {
            "id": [2 * batch_id, 2 * batch_id + 1],
            "text": [shared_text, prose(rng, 21)],
        }
        return level._windows(
            pa.record_batch({**columns, "copy": [0, 0], "start": [0, 0]})
        )

    batches = map(emit_windows, range(512))
    for _ in range(3):
        messages = pa.concat_tables(map(pa.table, batches))
        groups = [
            messages.filter(pc.field("address") == address)
            for address in pc.unique(messages["address"])
        ]
        loads = [pc.sum(pc.binary_length(group["state"])).as_py() for group in groups]
        assert sum(loads) == 3 * 512
        assert max(loads) < 32
        batches = map(level._relay_windows, groups)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc  y\n"), (3, "z a b c"), (4, "a b")]
    deduped_rows = sorted(
        remove_repeated_substrings(
            table_from_rows(spark, rows, DOCUMENTS_SCHEMA), 3
        ).collect()
    )
    assert [row.text for row in deduped_rows] == ["a b c", " x\ty\n", "z ", "a b"]
    assert [row.removed for row in deduped_rows] == [[], [(1, 4)], [(1, 4)], []]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_substrings(no_docs).collect() == []
