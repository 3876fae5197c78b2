"""Tests for the utilities shared by the text operators."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from footfall.llm.common import components, tokens
from footfall.llm.common.hashing import hash_longs, xxh64
from footfall.llm.common.parcels import ShuffleRouter, unpack_integers, pack_records
from footfall.llm.common.tables import to_keyed_rows, from_keyed_rows, with_prefix_sums
from footfall.llm.common.tasks import map_texts, use_small_batches
from footfall.llm.common.words import split_words
from footfall.sources.tables import table_from_rows
from tests.llm.corpus import sort_documents, prose, words_of
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,!'<|>#1aB\u0301éΣ東🙂",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=5,
)


def test_hashes_match_xxhash_and_spark(spark):
    data = np.random.default_rng(0).integers(256, size=700, dtype=np.uint8)
    starts = np.arange(340)
    assert xxh64(data, starts, 2 * starts).tolist() == [
        xxhash.xxh64_intdigest(data[n : 2 * n], 42) for n in starts
    ]
    spark_hashes = spark.range(-3, 3).select(F.xxhash64("id")).collect()
    assert hash_longs(np.arange(-3, 3)).tolist() == [value for (value,) in spark_hashes]


@given(TEXTS)
@settings(deadline=None, max_examples=60)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:]).single_spaced()
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in pairwise(words.byte_bounds)
    ]
    assert decoded == ["".join(f"{word} " for word in words_of(text)) for text in texts]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1))))
@settings(deadline=None, max_examples=60)
def test_packed_integers_round_trip(records):
    addresses, values = np.array(records, np.int64).reshape(-1, 2).T
    expected = [value for _, value in sorted(records, key=lambda record: record[0])]
    assert (
        unpack_integers(pack_records(addresses, {"value": values})["value"]).tolist()
        == expected
    )


def assert_encodes_like(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 32)
    monkeypatch.setattr(tokens, "_CACHED_IDS", 400)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(name))
    encoder = tokens.Encoder(tokenizer)
    rng = Random(0)
    for _ in range(300):
        edge_cases = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(rng.randrange(4))
        ]
        assert_encodes_like(
            encoder,
            tokenizer,
            [*edge_cases, None, prose(rng, rng.choice([0, 3, 3, 150]))],
        )


@pytest.mark.parametrize("odd_word", ["0", "1.0,", "zero"])
def test_encoder_preserves_tokens_that_collide_with_separator(odd_word):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    rng = Random(0)
    tokenizer.normalizer = normalizers.Replace("zero", "0")
    assert_encodes_like(
        tokens.Encoder(tokenizer),
        tokenizer,
        [f"{prose(rng, 900)} {odd_word} {prose(rng, 9)}"],
    )


def test_encoder_falls_back_to_full_text_for_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encodes_like(
        tokens.Encoder(tokenizer), tokenizer, ["one, two.\nthree", "", None]
    )


@pytest.mark.parametrize(("own_size", "mebibytes"), [(None, 4), ("8m", 8)])
def test_uses_small_arrow_batches_unless_session_overrides_size(
    spark, own_size, mebibytes
):
    session = spark.newSession()
    if own_size:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_size)
    use_small_batches(session)
    texts_df = session.range(20, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 1 << 20, "x").alias("text")
    )
    batch_sizes_df = map_texts(
        texts_df, lambda batch: {"rows": [len(batch)]}, "rows bigint", size=1 << 30
    )
    assert max(row.rows for row in batch_sizes_df.collect()) == mebibytes


def test_prefix_sums_accumulate_across_partitions(spark, no_coalescing):
    sums_df = with_prefix_sums(
        spark.range(200).repartition(4), ["id"], before=F.col("id"), rank=F.lit(1)
    )
    assert to_multiset(sums_df) == to_multiset(
        zip(range(200), accumulate(range(200), initial=0), range(200))
    )


def test_keys_are_unique_and_follow_document_order(docs, rows):
    keyed_df = to_keyed_rows(docs)
    actual = sorted(
        keyed_df.select("id", "copy", "row.doc_id", "row.text").collect(),
        key=lambda row: row[:2],
    )
    assert len({row[:2] for row in actual}) == len(rows)
    assert [row[2:] for row in actual] == sort_documents(rows)
    assert to_multiset(from_keyed_rows(keyed_df)) == to_multiset(docs)


def test_connected_components_handles_chain_and_star_graphs_across_partitions(
    spark, no_coalescing
):
    nodes = Random(0).sample(range(-1000, 1000), 150)
    chain, star = nodes[:50], nodes[50:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(chain[:9]),
    ]
    result_df = components.connected_components(
        table_from_rows(spark, edges, components.LINKS)
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(group)) for group in (chain, star) for node in group
    )


def test_spanning_edges_preserve_connectivity_on_buffer_overflow(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 8)
    edges = [np.array([[node, node], [node + 1, node + 2]]) for node in range(40)]
    batches = list(components.spanning_edges(edges))
    assert len(batches) > 1
    (star_edges,) = components.spanning_edges(
        [np.hstack([np.stack(batch.columns) for batch in batches])]
    )
    assert star_edges.to_pydict() == {"a": list(range(1, 42)), "b": [0] * 41}


@given(st.integers(1, 2**26), st.integers(2, 2**15))
@settings(deadline=None)
def test_router_reaches_target_from_any_source_within_fan_out_limit(
    num_addresses, fan_out
):
    router = ShuffleRouter.covering(num_addresses, fan_out)
    rng = np.random.default_rng(0)
    assert router.addresses >= num_addresses and router.base <= fan_out
    for current, target in rng.integers(router.addresses, size=(5, 2)):
        remaining_route = np.array([target])
        for _ in range(router.hops):
            (current,), remaining_route = router.step(
                current, remaining_route.astype(np.int64)
            )
        assert current == target
