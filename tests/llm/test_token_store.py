from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from footfall.llm import rans
from footfall.llm.common.tokens import tokenizer_file
from footfall.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import sort_documents
from tests.support import to_multiset


@pytest.fixture(scope="module")
def coded():
    ids = np.minimum(
        np.random.default_rng(0).zipf(1.3, 2 * rans.BLOCK_IDS + 777), 70_000
    )
    table = rans.FrequencyTable.from_counts(np.bincount(ids))
    return ids, table, rans.encode(ids, table)


@pytest.mark.parametrize(
    "count", [0, 1, 31, 33, rans.SEGMENT_IDS, rans.SEGMENT_IDS + 1, rans.BLOCK_IDS + 1]
)
def test_ids_round_trip_at_boundary_lengths(coded, count):
    ids, table, _ = coded
    assert np.array_equal(
        rans.decode(rans.encode(ids[:count], table), table), ids[:count]
    )


@pytest.mark.parametrize("counts", [[0, 0, 9], [10**15, 0, 1]])
def test_ids_with_extreme_frequencies_round_trip(counts):
    table = rans.FrequencyTable.from_counts(np.array(counts))
    ids = np.full(500, 2)
    assert np.array_equal(rans.decode(rans.encode(ids, table), table), ids)
    with pytest.raises(ValueError):
        rans.encode(np.array([1]), table)


def test_encoded_size_is_close_to_entropy(coded):
    ids, _, blocks = coded
    entropy_bits = -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    assert 8 * sum(map(len, blocks)) < 1.03 * entropy_bits


def test_blocks_and_ranges_decode_independently(coded):
    ids, table, blocks = coded
    assert np.array_equal(rans.decode(blocks[2:], table), ids[2 * rans.BLOCK_IDS :])
    start = rans.BLOCK_IDS + rans.SEGMENT_IDS + 5
    stop = 2 * rans.BLOCK_IDS + 9
    assert np.array_equal(
        rans.decode([b"never opened", *blocks[1:]], table, start, stop), ids[start:stop]
    )


def test_detects_corrupt_blocks_and_mismatched_frequency_table(coded):
    ids, table, (block, *_) = coded
    # Deliberately corrupted blocks.
    bit_flipped = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (0, 5, 9, 40, len(block) - 1)
    ]
    for corrupt_block in (*bit_flipped, block[:-4], b""):
        with pytest.raises(rans.CorruptBlock):
            rans.decode([corrupt_block], table)
    with pytest.raises(rans.CorruptBlock):
        rans.decode([block], rans.FrequencyTable.from_counts(np.bincount(ids) + 1))


def test_edge_case_rows_round_trip_in_document_order(
    spark, docs, rows, tmp_path, no_coalescing
):
    store_path = str(tmp_path / "store")
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    write_token_store(docs, store_path, tokenizer_path, end_id=2, frame_ids=2000)

    tokenizer, (doc_ids, texts) = Tokenizer.from_file(tokenizer_path), zip(
        *sort_documents(rows)
    )
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(bytes, ids),
        )
    )
    assert to_multiset(read_token_store(spark, store_path)) == to_multiset(expected)
    assert to_multiset(
        read_token_store(spark, store_path, expected[7][1], expected[20][1])
    ) == to_multiset(expected[7:20])


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, no_docs, tmp_path):
    args = no_docs, str(tmp_path / "store"), tokenizer_file("word_bpe_49k.json"), 2
    write_token_store(*args)
    assert read_token_store(spark, args[1]).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)
