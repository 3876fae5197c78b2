"""Document quality filtering with weak supervision.

Cheap heuristic rules (labelling functions) vote on each document or abstain. A label model estimates each
rule's accuracy from corpus-wide agreement, without labels, and combines the votes into a probability.
Unlike a filter that requires every rule to pass, a single failed rule does not drop a good document.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import column_named
from footfall.llm.common.arrays import factorize, run_indices, to_binary
from footfall.llm.common.hashing import mix64
from footfall.llm.common.tables import checkpoint_rows, from_keyed_rows
from footfall.llm.common.tasks import make_text_udf
from footfall.llm.common.words import Words, byte_class, in_byte_class, split_words

# Features available to the rules. Each is a count over the full text.
SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a 3-word window that the text holds more than once",
    "n_marks": "ASCII punctuation marks and symbols",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_ragged_words": "words that are a lone mark or end in two",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
}

BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Rule(NamedTuple):
    """A labelling function defined by SQL predicates over ``SIGNALS``. Abstains when neither matches."""

    name: str
    bad: str
    good: str | None = None

    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN {self.bad} THEN -1 WHEN {self.good or 'false'} THEN 1 ELSE 0 END"
        )


# The absence of one defect is weak evidence, so only rules that detect prose cast positive votes.
RULES = (
    Rule(
        "plain_words",
        "n_ragged_words > 0.25 * n_words",
        good="n_ragged_words < 0.1 * n_words",
    ),
    Rule(
        "sentences",
        "n_closed_lines < 0.2 * n_lines",
        good="n_closed_lines > 0.9 * n_lines",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < 2 * sqrt(n_words)",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("punctuation", "n_marks > 0.2 * word_chars"),
    Rule("shouting", "n_capitals > 0.4 * word_chars"),
    Rule("numbers", "n_digits > 0.3 * word_chars"),
    Rule("few_small_letters", "n_marks + n_capitals + n_digits > 0.5 * word_chars"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("one_word", "n_top_word > 0.25 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.35 * n_words"),
    Rule("too_short", "n_words < 50"),
)

# Prior pseudo-counts of (negative, abstain, positive) votes on about 30 bad and 30 good documents.
# They regularise the fit when the corpus is small or contains only good documents.
_PRIOR_VOTE_COUNTS = [[12, 12, 6], [1, 10, 19]]
_ONE_SIDED_PRIOR_VOTE_COUNTS = [[7, 23, 0.01], [0.2, 29.8, 0.01]]
_MAX_STEPS = 100_000

_PUNCTUATION = byte_class(string.punctuation.encode())
_COUNTED_BYTES = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_marks": _PUNCTUATION,
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
}
_SENTENCE_END = "[.!?…。！？][\"'”’»)]?$"


class LabelModel(NamedTuple):
    """Dawid-Skene (1979) label model: the prior for good documents and each rule's vote rates per class.

    ``rates[is_good, rule, vote + 1]`` is the probability of a vote given the class. Accuracy is modelled per
    class because most rules detect only one kind of low-quality text.
    """

    rules: Sequence[Rule]
    good_share: float
    rates: np.ndarray

    @property
    def accuracies(self) -> list[float]:
        """The probability that each rule is correct when it does not abstain."""
        p_bad = self.rates[0] * (1 - self.good_share)
        p_good = self.rates[1] * self.good_share
        return (
            (p_bad[:, 0] + p_good[:, 2]) / (1 - p_bad[:, 1] - p_good[:, 1])
        ).tolist()

    def probability(self) -> Column:
        """Return the posterior probability that a row is good, given its ``SIGNALS`` columns."""
        weights = np.log(self.rates[1] / self.rates[0]).tolist()
        log_ratios = (
            F.lit(vote_weights)[rule.vote() + 1]
            for rule, vote_weights in zip(self.rules, weights)
        )
        return 1 / (
            1
            + F.exp(
                -sum(
                    log_ratios, F.lit(math.log(self.good_share / (1 - self.good_share)))
                )
            )
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``SIGNALS``, ``base_failed``, ``quality`` (the posterior) and ``kept`` per row.

    A text fails the base check if it has fewer than 50 words (including null and empty texts) or if over
    half of its words are in repeated trigrams. Other rows are kept if their quality meets the threshold.
    Rows are scored on their full text only, without truncation, so ids may be null, duplicate rows get the
    same result, and other columns are ignored. Empty input returns no rows.
    """
    signals = checkpoint_rows(_with_signals(docs, "doc_id"), "quality-signals")
    return _apply_label_model(signals, fit_label_model(signals, rules), threshold)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, unchanged. Scans the text twice to avoid shuffling it."""
    model = fit_label_model(_with_signals(docs), rules)
    rows = _with_signals(docs, F.struct(*map(column_named, docs.columns)).alias("row"))
    return from_keyed_rows(_apply_label_model(rows, model, threshold).filter("kept"))


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies with expectation-maximisation (EM), assuming independent errors.

    Uses all rows, without sampling. Spark aggregates them by vote pattern, so the collected result is
    bounded by the rule set (27,648 patterns for the defaults) rather than by corpus size.
    """
    patterns = (
        signals.groupBy(F.array(*(rule.vote() for rule in rules)).alias("votes"))
        .count()
        .collect()
    )
    patterns.sort()
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, len(rules))
    counts = np.array([count for _, count in patterns], np.float64)
    one_hot_votes = (votes[:, :, None] == [-1, 0, 1]).astype(np.float64)
    priors = np.stack(
        [
            _PRIOR_VOTE_COUNTS if rule.good else _ONE_SIDED_PRIOR_VOTE_COUNTS
            for rule in rules
        ],
        axis=1,
    )

    # Initialise EM with a soft majority vote, which also determines which latent class is the good one.
    posterior = 1 / (1 + 4.0 ** -votes.sum(axis=1))
    for _ in range(_MAX_STEPS):
        vote_counts = (
            np.tensordot(
                counts * np.stack([1 - posterior, posterior]), one_hot_votes, 1
            )
            + priors
        )
        rates = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        good_share = (counts @ posterior + 1) / (counts.sum() + 2)
        odds_against = (
            (1 - good_share)
            / good_share
            * np.exp(np.tensordot(one_hot_votes, np.log(rates[0] / rates[1])))
        )
        prev_posterior = posterior
        posterior = 1 / (1 + odds_against)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-7):
            return LabelModel(rules, float(good_share), rates)
    raise ArithmeticError(f"the rules' accuracies did not settle in {_MAX_STEPS} steps")


def text_signals(texts: pa.Array) -> pa.StructArray:
    """Compute the ``SIGNALS`` for each text. Words and lines are compared by value, not by hash."""
    words = split_words(texts).single_spaced()
    signals = {
        **_character_signals(words),
        **_word_signals(words),
        **_line_signals(texts),
    }
    return pa.StructArray.from_arrays(
        [signals[name] for name in SIGNALS], list(SIGNALS)
    )


def _with_signals(docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    signals_udf = make_text_udf(
        text_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    return docs.select(*passthrough_cols, F.inline(F.array(signals_udf("text"))))


def _apply_label_model(
    signals: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    scores = signals.withColumns(
        {"base_failed": F.expr(BASE_FAILED), "quality": model.probability()}
    )
    return scores.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def _count_per_run(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct pair. Mixing the bits first reduces hash table collisions."""
    return factorize(mix64((left << 32 | right).view(np.uint64)))


def _character_signals(words: Words) -> dict[str, np.ndarray]:
    data, bounds = words.data, words.byte_bounds
    continuation_bytes = _count_per_run(data & 0xC0 == 0x80, bounds)
    counts = {
        name: _count_per_run(in_byte_class(data, members), bounds)
        for name, members in _COUNTED_BYTES.items()
    }
    return {**counts, "word_chars": np.diff(bounds) - words.counts - continuation_bytes}


def _word_signals(words: Words) -> dict[str, np.ndarray]:
    text_idx = run_indices(words.bounds)
    vocab_codes = factorize(
        to_binary(words.data, np.append(words.starts, len(words.data)))
    )
    word_codes = _factorize_pairs(text_idx, vocab_codes)
    word_freqs = np.bincount(word_codes)[word_codes]
    # A trigram can only repeat if all of its words do. Word codes are unique to each text, so a trigram that
    # crosses a text boundary never matches another.
    starts = np.flatnonzero(
        (word_freqs[:-2] > 1) & (word_freqs[1:-1] > 1) & (word_freqs[2:] > 1)
    )
    trigrams = _factorize_pairs(
        _factorize_pairs(word_codes[starts], word_codes[starts + 1]),
        word_codes[starts + 2],
    )
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True

    max_freqs = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_freqs, text_idx, word_freqs)
    is_first_occurrence = np.diff(np.maximum.accumulate(word_codes), prepend=-1) > 0
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    return {
        "n_words": words.counts,
        "n_repeat_words": _count_per_run(is_repeated, words.bounds),
        "n_ragged_words": _count_per_run(
            in_byte_class(last_byte, _PUNCTUATION)
            & in_byte_class(prev_byte, _PUNCTUATION),
            words.bounds,
        ),
        "n_distinct_words": _count_per_run(is_first_occurrence, words.bounds),
        "n_top_word": max_freqs,
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    bounds = lines_per_text.offsets.to_numpy().astype(np.int64)
    trimmed = pc.ascii_rtrim_whitespace(lines)
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    line_codes = factorize(run_indices(bounds) * len(lines) + factorize(lines))
    is_duplicate = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    ends_sentence = pc.match_substring_regex(trimmed, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    return {
        "n_lines": _count_per_run(is_nonblank, bounds),
        "n_dup_lines": _count_per_run(is_nonblank & is_duplicate, bounds),
        "n_closed_lines": _count_per_run(ends_sentence, bounds),
    }
