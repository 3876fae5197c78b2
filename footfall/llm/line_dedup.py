"""Corpus-wide deduplication of repeated line spans using sliding windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.common.tables import KEY, to_keyed_rows, from_keyed_rows
from footfall.llm.common.words import WORD_CHARACTER


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, keeping the first occurrence in the corpus.

    Lines are split on ``\\n`` and compared exactly. A window is ``window`` consecutive non-blank lines; blank
    lines are skipped, and removed only if they fall inside a removed window. Occurrences are ordered by
    document, then by position within the document. Duplicates are detected on the original input and
    overlapping windows are merged, so a longer repeated span is removed in full.

    Returns all input rows and columns, plus ``n_lines`` and ``n_removed_lines``, overwriting any existing
    columns with those names. Null text stays null and has zero lines. Empty texts and texts shorter than one
    window are unchanged. Later copies of any other text, including duplicate rows, lose all non-blank lines.
    Texts are processed without truncation. Null IDs sort last, and ties on ID are broken by text. Empty input
    returns no rows.

    Windows are shuffled as 128-bit hashes and reduced to their first occurrence by map-side aggregation, so
    even a hot key shared by a third of the corpus shuffles only one row per task.
    """
    if window < 1:
        raise ValueError("window must be positive")
    rows = to_keyed_rows(docs)
    with_lines = _with_lines(rows.join(_first_occurrences(rows, window), KEY, "left"))

    lines, non_blank = F.col("lines"), F.col("filled")
    duplicate_windows = F.array_except(
        _index_range(F.size(non_blank) - window + 1), F.coalesce("firsts", F.array())
    )
    removed_indices = F.flatten(
        F.transform(
            duplicate_windows,
            lambda i: F.sequence(non_blank[i], non_blank[i + window - 1]),
        )
    )
    with_kept_indices = with_lines.withColumn(
        "kept", F.array_except(_index_range(F.size(lines)), removed_indices)
    )

    text = F.array_join(F.transform("kept", lambda i: lines[i]), "\n")
    output_columns = {
        "text": F.when(F.col("row.text").isNotNull(), text),
        "n_lines": F.size(lines).cast("bigint"),
        "n_removed_lines": (F.size(lines) - F.size("kept")).cast("bigint"),
    }
    # Use a generator as an optimization barrier. Otherwise, predicate pushdown would inline these expressions
    # into a downstream filter and re-split the text for every line.
    barrier = F.inline(
        F.array(
            F.struct(*(value.alias(name) for name, value in output_columns.items()))
        )
    )
    return from_keyed_rows(
        with_kept_indices.select("row", barrier),
        {name: F.col(name) for name in output_columns},
    )


def _first_occurrences(rows: DataFrame, window: int) -> DataFrame:
    """Return each document's ``firsts``: the indices of its windows that are first occurrences in the corpus."""
    non_blank_lines = F.filter(F.split("row.text", "\n"), _contains_word)
    hashed = rows.select(
        *KEY, F.transform(non_blank_lines, lambda line: _hash128(line)).alias("hashes")
    )
    n_windows = F.greatest(F.size("hashes") - window + 1, F.lit(0))
    shifted = (F.slice("hashes", shift + 1, n_windows) for shift in range(window))
    windows = hashed.select(
        *KEY, F.posexplode(F.arrays_zip(*shifted)).alias("number", "lines")
    )
    return (
        windows.groupBy(_hash128(F.col("lines")))
        .agg(F.min(F.struct(*KEY, "number")).alias("first"))
        .select("first.*")
        .groupBy(*KEY)
        .agg(F.collect_list("number").alias("firsts"))
    )


def _with_lines(rows: DataFrame) -> DataFrame:
    """Add a ``lines`` array and a ``filled`` array holding the indices of the non-blank lines."""
    with_lines = rows.withColumn(
        "lines", F.coalesce(F.split("row.text", "\n"), F.array())
    )
    indices = F.transform("lines", lambda line, i: F.when(_contains_word(line), i))
    return with_lines.withColumn("filled", F.array_compact(indices))


def _contains_word(line: Column) -> Column:
    return line.rlike(WORD_CHARACTER)


def _hash128(value: Column) -> Column:
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
