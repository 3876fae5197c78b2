"""Shards of near-equal size, cut from a Hilbert curve through the documents' metadata.

Neighbours on the curve are close in every dimension at once, so each shard covers a small box of values
and a filter on any dimension can skip most files. Only built-in functions are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import column_named
from footfall.llm.common.tables import (
    KEY,
    to_keyed_rows,
    checkpoint_rows,
    from_keyed_rows,
    with_prefix_sums,
)
from footfall.plans.joins import join_null_safe
from footfall.plans.sizing import broadcast_if_small

_MAX_BITS = 10


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 8
) -> DataFrame:
    """Where each document goes: ``doc_id``, ``size``, ``text_crc32``, ``curve_index``, ``shard``, ``slot``.

    Each dimension, a column of any ordered type, is quantised by rank into ``2 ** bits`` cells, with nulls
    first. ``size`` is the text's UTF-8 bytes plus one; a null text counts, and is checksummed, as empty.
    A shard's size differs from the mean by at most that of the largest document, so shards stay empty only
    beside a document larger than the mean. Slots count from 0 along the curve.

    Documents in one cell are ordered by checksum, which puts equal texts side by side, and then in document
    order. A cut may fall anywhere, so a hot source or a flood of copies spreads over several shards.
    Every row gets a slot, also if it is repeated or has no id, and a long text is never split. Other columns
    are ignored, whatever their names. An empty table gives no rows.
    """
    needed = dict.fromkeys(["doc_id", "text", *dimensions])
    return _plan_shards(
        to_keyed_rows(docs.select(*map(column_named, needed))), dimensions, shards, bits
    ).drop(*KEY)


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], shards: int, bits: int = 8
) -> None:
    """Write the documents with their ``slot`` to new folders ``shard=<n>``, each file a run of the curve."""
    rows = to_keyed_rows(docs)
    plan = _plan_shards(rows, dimensions, shards, bits).select(*KEY, "shard", "slot")
    placed = from_keyed_rows(
        rows.join(plan, KEY), {"shard": F.col("shard"), "slot": F.col("slot")}
    )
    runs = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    runs.write.partitionBy("shard").parquet(path)


def with_curve_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2 ** bits`` with their ``curve_index`` on the Hilbert curve.

    This follows Skilling, "Programming the Hilbert curve" (2004). Each step is a projection of its own, so
    that the generated code holds its result in a variable instead of repeating it.
    """
    head, planes = axes[0], range(bits - 1, 0, -1)
    for plane in planes:
        below = (1 << plane) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {plane}) = 1"
            swap = f"({head} ^ {axis}) & {below}"
            step = {
                axis: f"{axis} ^ if({is_set}, 0, {swap})",
                head: f"{head} ^ if({is_set}, {below}, {swap})",
            }
            cells = cells.withColumns(
                {name: F.expr(value) for name, value in step.items()}
            )

    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {plane})), {plane * len(axes) + place})"
        for plane in range(bits)
        for place, axis in enumerate(reversed(axes))
    )
    # The interleaved bits are the index in Gray code.
    return reduce(
        lambda rows, shift: rows.withColumn(
            "curve_index", F.expr(f"curve_index ^ (curve_index >> {shift})")
        ),
        (1, 2, 4, 8, 16, 32),
        cells.withColumn("curve_index", F.expr(interleaved)).drop(*axes),
    )


def _plan_shards(
    rows: DataFrame, dimensions: Sequence[str], shards: int, bits: int
) -> DataFrame:
    if shards < 1:
        raise ValueError("shards must be positive")
    if not 1 <= bits <= _MAX_BITS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"each dimension takes 1 to {_MAX_BITS} bits, and all together 1 to 63"
        )

    axes = [f"axis_{number}" for number in range(len(dimensions))]
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    measured = rows.select(
        *KEY,
        "row.doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        *(F.col("row")[name].alias(axis) for name, axis in zip(dimensions, axes)),
    )
    points = checkpoint_rows(measured, "shard-points")
    count, total = points.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()

    cells = reduce(
        lambda cells, axis: _quantise_by_rank(cells, points, axis, count, bits),
        axes,
        points,
    )
    order = ["curve_index", "text_crc32", *KEY]
    placed = with_prefix_sums(
        with_curve_index(cells, axes, bits), order, before=F.col("size"), rank=F.lit(1)
    )
    # A document goes to the shard in which its middle byte falls.
    shard = F.expr(
        f"int(cast(2 * before + size AS decimal(20)) * {shards} div {2 * total})"
    )
    placed = checkpoint_rows(placed.withColumn("shard", shard), "shard-runs")

    # One row per shard.
    openings = F.broadcast(placed.groupBy("shard").agg(F.min("rank").alias("opening")))
    slot = (F.col("rank") - F.col("opening")).alias("slot")
    columns = [*KEY, "doc_id", "size", "text_crc32", "curve_index", "shard", slot]
    return placed.join(openings, "shard").select(*columns)


def _quantise_by_rank(
    cells: DataFrame, points: DataFrame, axis: str, count: int, bits: int
) -> DataFrame:
    """Replace a column with the cell in which the middle rank of its value falls."""
    values = with_prefix_sums(
        points.groupBy(axis).count(), [axis], before=F.col("count")
    )
    cell = F.expr(f"(2 * before + count) * {1 << bits} div {2 * max(count, 1)}")
    scale = broadcast_if_small(
        checkpoint_rows(values.select(axis, cell.alias("cell")), "shard-scale")
    )
    return (
        join_null_safe(cells, scale, [axis], "inner")
        .drop(axis)
        .withColumnRenamed("cell", axis)
    )
