"""Small synthetic corpora for the tests."""

import re
from random import Random

from footfall.sources.tables import table_from_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "copy",
    "row",
    "count",
    "lines",
    "kept",
    "later",
    "n_words",
    "quality",
    "_range",
    "a.b",
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, num_words, per_line=12):
    """Generate text from random pseudo-words, one sentence per line."""
    syllables = "ka lo mi ren tas é ñu sch ber on the di qua zel".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_edge_case_rows():
    """Build rows covering duplicate texts, IDs and rows, shared passages, unusual whitespace, long texts and nulls."""
    rng = Random(1)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(12)]
    passage = prose(rng, 60)
    long_text = prose(rng, 30_000)
    texts += [f"{prose(rng, 30)}\n{passage}\n{prose(rng, 30)}" for _ in range(12)]
    texts += [
        texts[0],
        texts[0],
        texts[1].upper(),
        texts[2].replace("\n", "\n \n"),
        f"{texts[3]}\n{texts[3]}",
    ]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "a\x0bb\x0cc\rd  e\u00a0f 東京 🙂",
        "la " * 90,
        "x" * 5000,
        "a\n" * 7,
    ]
    texts += [long_text, long_text.replace("ka", "ko", 3)]
    ids = rng.sample(range(-20, 200), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[4],
        (ids[5], texts[6]),
        (None, texts[7]),
        (None, None),
        (2**62, passage),
        (-(2**63), "z"),
    ]


def sort_documents(rows):
    """Sort rows by document ID (nulls last), then by UTF-8 text (nulls first)."""
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            row[1] is not None,
            (row[1] or "").encode(),
        ),
    )


def make_documents_df(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return table_from_rows(
        spark, [(*row, None, *CONFLICTING_COLUMNS[1:]) for row in rows], schema
    ).repartition(3)
