"""On-disk storage for a tokenised corpus, as rANS blocks in document order.

A store is a directory of three Parquet tables. Parquet is only the container format: it lets Spark's
committers write the blocks to any file system, even when tasks fail or are retried.

* ``frequencies``: the frequency table shared by all blocks, computed over the whole corpus.
* ``frames``: runs of whole documents, each with its ``doc_ids``, their ``lengths`` and the encoded ``blocks``.
* ``index``: each frame's start offset in the token stream. It is written last, so any store that can be
  opened is complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import rans
from footfall.llm.common.arrays import lengths_to_bounds, from_binary, to_binary
from footfall.llm.common.tables import (
    KEY,
    low_disk_writes,
    to_keyed_texts,
    checkpoint_rows,
    with_prefix_sums,
)
from footfall.llm.common.tasks import map_texts, slice_by_bytes
from footfall.llm.common.tokens import load_encoder
from footfall.plans.sizing import MEBIBYTE, broadcast_if_small
from footfall.plans.workers import add_package_to_worker_path

_FREQUENCIES_SCHEMA = "token bigint, frequency bigint"
_FRAMES_SCHEMA = (
    "n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
)
_INDEX_SCHEMA = "frame bigint, n_ids bigint, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Frames are large rows that are already compressed. Small row groups let many tasks read one file.
_FRAME_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * MEBIBYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    frame_ids: int = 32 * rans.BLOCK_IDS,
) -> None:
    """Tokenise the documents, append ``end_id`` to each, and write them to a new store in document order.

    A null or empty text is stored as just ``end_id``. Duplicate rows are all written, null ids sort last,
    and other columns are ignored. Frames hold about ``frame_ids`` tokens and never split a document, so a very
    long document produces a long frame. Empty input produces an empty store. Existing data is never overwritten.
    """
    spark = docs.sparkSession
    vocab_size = max(load_encoder(tokenizer_path).vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)

    def tokenize(batch: pa.RecordBatch) -> dict:
        ids, bounds = load_encoder(tokenizer_path).encode(batch["text"], end_id)
        return {name: batch[name] for name in (*KEY, "doc_id")} | {
            "ids": to_binary(ids.astype(id_type), bounds)
        }

    tokens = map_texts(
        to_keyed_texts(docs),
        tokenize,
        "id bigint, copy bigint, doc_id bigint, ids binary",
    )
    tokens = checkpoint_rows(tokens, "tokens")
    table = rans.FrequencyTable.from_counts(_count_ids(tokens, id_type, vocab_size))

    sorted_tokens = (
        tokens.repartitionByRange(*KEY)
        .sortWithinPartitions(*KEY)
        .select("doc_id", "ids")
    )
    frames = sorted_tokens.mapInArrow(
        partial(_encode_frames, table, id_type, frame_ids), _FRAMES_SCHEMA
    )
    with low_disk_writes(spark):
        frames_with_id = frames.withColumn("frame", F.monotonically_increasing_id())
        frames_with_id.write.options(**_FRAME_WRITE_OPTIONS).parquet(f"{path}/frames")

    used_ids = np.flatnonzero(table.frequencies)
    frequencies = pa.table(
        {"token": used_ids, "frequency": table.frequencies[used_ids]}
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(f"{path}/frequencies")
    frame_sizes = _read_frames(spark, path).select("frame", "n_ids")
    with_prefix_sums(frame_sizes, ["frame"], start=F.col("n_ids")).hint(
        "rebalance"
    ).write.parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int = (1 << 63) - 1
) -> DataFrame:
    """Read the stored documents, optionally only those that begin within ``[start, stop)`` in the token stream.

    Returns ``doc_id``, ``start``, ``n_tokens`` and the ``ids`` as little-endian unsigned 32-bit integers.
    Frames are decoded in parallel, and a corrupt frame fails the job.
    """
    frequencies = (
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    table = rans.FrequencyTable(
        np.bincount(
            frequencies["token"].to_numpy(), frequencies["frequency"].to_numpy()
        )
    )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    filtered_index = index.filter(
        (F.col("start") + F.col("n_ids") > start) & (F.col("start") < stop)
    )
    # Use a range filter so that predicate pushdown skips the row groups of all other frames.
    first, last = filtered_index.agg(F.min("frame"), F.max("frame")).first()
    frames = _read_frames(spark, path).filter(
        F.col("frame").between(F.lit(first), F.lit(last))
    )
    frames_with_start = frames.join(
        broadcast_if_small(filtered_index.select("frame", "start")), "frame"
    )
    add_package_to_worker_path(spark)
    return frames_with_start.mapInArrow(
        partial(_decode_frames, table, start, stop), _DOCUMENTS_SCHEMA
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"frame bigint, {_FRAMES_SCHEMA}").parquet(
        f"{path}/frames"
    )


def _count_ids(tokens: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. Tasks emit partial counts, and at most one row per id is collected."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["ids"], MEBIBYTE):
                counts += np.bincount(
                    from_binary(batch["ids"][chunk], id_type)[0], minlength=vocab_size
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, _FREQUENCIES_SCHEMA)
        .groupBy("token")
        .sum("frequency")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_frames(
    table: rans.FrequencyTable,
    id_type: np.dtype,
    frame_ids: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["ids"], frame_ids * id_type.itemsize):
            ids, bounds = from_binary(batch["ids"][chunk], id_type)
            arrays = {
                "doc_ids": batch["doc_id"][chunk],
                "lengths": pa.array(np.diff(bounds)),
                "blocks": pa.array(rans.encode(ids, table), pa.binary()),
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            yield pa.record_batch({"n_ids": [len(ids)], **columns})


def _decode_frames(
    table: rans.FrequencyTable, start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frame_start, doc_ids, lengths, blocks in zip(
            *batch.select(["start", "doc_ids", "lengths", "blocks"])
        ):
            bounds = lengths_to_bounds(lengths.values.to_numpy())
            starts = frame_start.as_py() + bounds[:-1]
            first, last = np.searchsorted(starts, [start, stop])
            bounds = bounds[first : last + 1]
            ids = rans.decode(blocks.as_py(), table, bounds[0], bounds[-1])
            if len(ids) != bounds[-1] - bounds[0]:
                raise rans.CorruptBlock("a frame lacks some of its blocks")
            metadata = {
                "doc_id": doc_ids.values[first:last],
                "start": starts[first:last],
                "n_tokens": np.diff(bounds),
            }
            yield pa.record_batch(
                metadata | {"ids": to_binary(ids, bounds - bounds[0])}
            )
