import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from footfall.llm.common.tables import checkpoint_rows
from footfall.llm.common.tokens import tokenizer_file
from footfall.llm.queries import PACKING_TOKENIZER
from footfall.sources.tables import read_table, table_from_rows
from tests.llm.corpus import make_documents_df, sort_documents, prose, words_of
from tests.llm.test_packing import reference_chunks
from tests.support import to_multiset

BENCHMARK_ITEM = prose(Random(7), 30)


def write_tables(spark, output_dir, rows, benchmark_item=BENCHMARK_ITEM):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    table_from_rows(
        spark, [(1, benchmark_item)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = Random(0)
    clean = [(doc_id, prose(rng, 900)) for doc_id in (1, 2, 3, 4, None)]
    unique_text = prose(rng, 80)
    shared_text = "\n".join(clean[0][1].split("\n")[5:9])
    # Deliberately low-quality, duplicate and contaminated documents.
    low_quality = [(10, prose(rng, 200).replace(" ", " | ")), (11, None), (12, "")]
    duplicates = [clean[1], (20, clean[2][1])]
    near_duplicates = [(30, clean[3][1].replace("\n", " ") + " More.")]
    contaminated = [(40, f"{prose(rng, 100)} {BENCHMARK_ITEM} {prose(rng, 100)}")]
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *clean,
            (5, f"{unique_text}\n{shared_text}"),
            *low_quality,
            *duplicates,
            *near_duplicates,
            *contaminated,
        ],
    )

    expected_by_stage = [
        [
            *clean,
            (5, f"{unique_text}\n{shared_text}"),
            *duplicates,
            *near_duplicates,
            *contaminated,
        ],
        [*clean, (5, unique_text), *near_duplicates, *contaminated],
        [*clean, (5, unique_text), *contaminated],
        [*clean, (5, unique_text)],
    ]
    source_df = docs_df = read_table(spark, data_dir, "documents")
    for (name, stage), expected in zip(STAGES[:-1], expected_by_stage, strict=True):
        docs_df = checkpoint_rows(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == source_df.dtypes
        result_df = docs_df.select("doc_id", "text", "n_chars", "row")
        assert to_multiset(result_df) == to_multiset(
            (*row, len(row[1]), "row") for row in expected
        )

    chunks = reference_chunks(
        expected_by_stage[-1], tokenizer_file(PACKING_TOKENIZER), 1024
    )
    packed_df = STAGES[-1][1](spark, docs_df, data_dir).drop("sequence_id", "offset")
    assert to_multiset(packed_df) == to_multiset(
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks
    )


def test_decontamination_detects_benchmark_fragments_left_by_line_dedup(
    spark, tmp_path
):
    rng, stages = Random(0), dict(STAGES)
    item = prose(rng, 70, per_line=14)
    contaminated = [
        (doc_id, f"{prose(rng, 60)} {item} {prose(rng, 60)}") for doc_id in (1, 2)
    ]
    data_dir = write_tables(
        spark, tmp_path, [*contaminated, (3, prose(rng, 200))], item
    )

    deduped_df = checkpoint_rows(
        stages["line_dedup"](spark, read_table(spark, data_dir, "documents"), data_dir),
        "cut",
    )
    assert [row.doc_id for row in deduped_df.collect() if item in row.text] == [1]
    assert [
        row.doc_id
        for row in stages["benchmark_decontamination"](
            spark, deduped_df, data_dir
        ).collect()
    ] == [3]


@pytest.mark.parametrize("text", [None, "", "\n \n"])
def test_line_dedup_preserves_null_and_blank_input_texts(spark, text):
    docs_df = table_from_rows(
        spark, [(1, text, None)], "doc_id bigint, text string, n_chars bigint"
    )
    assert to_multiset(dict(STAGES)["line_dedup"](spark, docs_df, "")) == to_multiset(
        docs_df
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("stage", "null_texts_left"), list(zip(dict(STAGES[:-1]), [0, 2, None, 2]))
)
def test_each_filter_handles_edge_case_rows_in_isolation(
    spark, docs, rows, tmp_path, stage, null_texts_left
):
    input_df = docs.withColumn("n_chars", F.lit(None).cast("bigint"))
    result_df = dict(STAGES)[stage](spark, input_df, write_tables(spark, tmp_path, []))
    assert result_df.dtypes == input_df.dtypes
    texts = [row.text for row in result_df.collect()]
    assert (
        next(text for _, text in sort_documents(rows) if len(text or "") > 100_000)
        in texts
    )
    if null_texts_left is None:
        assert sum(not words_of(text) for text in texts) == 1
    else:
        assert texts.count(None) == null_texts_left
