import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from footfall.llm.quality import Rule, drop_low_quality, fit_label_model, score_quality
from footfall.sources.tables import read_table, table_from_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, prose, words_of
from tests.support import to_multiset, physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeats > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_edge_case_rows_match_brute_force(docs, rows):
    scored_df = score_quality(docs)
    assert to_multiset(scored_df.select(BASE_COLUMNS)) == to_multiset(
        (doc_id, *reference_base_signals(text)) for doc_id, text in rows
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_tolerates_single_rule_violation_but_drops_corrupt_text_and_base_failures(
    spark,
):
    rng = Random(0)
    phrase = " ".join(f"w{chr(97 + i)}" for i in range(15))
    unique_words = " ".join(f"word{a}{b}" for a in "abcde" for b in "abcdef")
    good_texts = [prose(rng, 120) for _ in range(40)]
    good_texts += [
        prose(rng, 50),
        prose(rng, 120).replace(" ", " #", 20),
        f"{phrase} {phrase} {unique_words}.",
    ]
    # Deliberately corrupted prose.
    bad_texts = [
        prose(rng, 120).replace(" ", filler) for filler in (" | ", "### ", "$$$ ")
    ]
    bad_texts += [
        prose(rng, 120).upper().replace(" ", "!! "),
        prose(rng, 49),
        f"{phrase} x {phrase} x {unique_words}.",
        None,
    ]
    rows = list(enumerate(good_texts + bad_texts))

    filtered_df = drop_low_quality(make_documents_df(spark, [*rows, rows[0]]))
    assert to_multiset(filtered_df) == to_multiset(
        (*row, None, *CONFLICTING_COLUMNS[1:])
        for row in [*rows[: len(good_texts)], rows[0]]
    )
    assert "hashpartitioning" not in physical_plan(filtered_df)


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    rules = [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    model = fit_label_model(table_from_rows(spark, votes.tolist(), list("abcd")), rules)
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.03
    )


def test_predictions_match_held_out_labels(spark, medium_dir):
    scored_df = (
        score_quality(read_table(spark, medium_dir, "documents"))
        .filter("n_words >= 50")
        .select("doc_id", "kept")
    )
    labeled_rows = scored_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.kept == label for row in labeled_rows if row.quality == label])
            > 0.97
        )


def test_empty_input_returns_no_scores(no_docs):
    assert score_quality(no_docs).collect() == []
