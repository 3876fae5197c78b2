"""Page similarity based on audience overlap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.lineage import materialize
from footfall.plans.partitioning import repartition_for_fan_out
from footfall.plans.sizing import broadcast_if_small, estimate_task_count
from footfall.plans.workers import add_package_to_worker_path

_TILE_KEYS = ["block", "other_block"]
# A term is a partial co-occurrence count: ``users`` counts the users that each of ``pages`` shares with each
# of ``others``. Single-user terms omit that column, since every count is 1.
_TERMS_SCHEMA = "block bigint, other_block bigint, pages array<bigint>, others array<bigint>, users array<bigint>"
_RELATED_PAGES_SCHEMA = (
    "web_pageid bigint, related_pageid bigint, shared_users bigint, similarity double"
)
_TERM_BATCH_SIZE = 2048


def find_related_pages(views: DataFrame, top: int, block_pages: int = 512) -> DataFrame:
    """Return each page's ``top`` related pages by audience Jaccard ``similarity``, breaking ties by lower id.

    Co-occurrence counts are the product of the user-page matrix's transpose with the matrix. Pages are hashed
    into blocks of about ``block_pages``, and each pair of blocks is multiplied into a tile of bounded size
    that emits only the top matches per page. The full set of page pairs is never exploded into rows, even for
    a crawler that viewed every page. Counts are pre-aggregated with a salt to limit skew from popular pages.
    Pages are shuffled as ids only; audience sizes are joined after the pre-aggregation.
    """
    add_package_to_worker_path(views.sparkSession)
    user_pages = materialize(
        views.select("user_id", "web_pageid").dropna().distinct(), "page-readers"
    )
    audience_sizes = materialize(
        user_pages.groupBy("web_pageid").agg(F.count("*").alias("readers")), "audiences"
    )
    num_blocks = audience_sizes.count() // block_pages + 1
    user_blocks = (
        repartition_for_fan_out(user_pages, "user_id")
        .groupBy(
            "user_id",
            F.pmod(F.xxhash64("web_pageid"), F.lit(num_blocks)).alias("block"),
        )
        .agg(F.collect_list("web_pageid").alias("pages"))
    )
    # Use a window because a self-join would read the shuffle and aggregate user_blocks twice.
    same_user_blocks = F.collect_list(F.struct("block", "pages")).over(
        Window.partitionBy("user_id")
    )
    terms = (
        user_blocks.withColumn("of_same_user", same_user_blocks)
        .select(
            *user_blocks.columns,
            F.inline("of_same_user").alias("other_block", "others")
        )
        .filter("block < other_block OR block = other_block AND size(pages) > 1")
        .select(
            *_TILE_KEYS,
            "pages",
            "others",
            F.pmod(F.xxhash64("user_id"), F.lit(estimate_task_count(user_pages))).alias(
                "lot"
            )
        )
    )

    def pre_aggregate_terms(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = _CooccurrenceTile()
        for batch in batches:
            tile.add(batch)
        sums = tile.as_terms()
        yield pa.record_batch(
            {
                name: pa.repeat(value, len(sums["pages"]))
                for name, value in zip(_TILE_KEYS, key)
            }
            | sums
        )

    def compute_tile_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile, user_counts = _CooccurrenceTile(), {}
        for batch in batches:
            user_counts.update(
                zip(batch["pages"].flatten().to_pylist(), batch["readers"].to_pylist())
            )
            tile.add(batch.filter(batch["others"].value_lengths().to_numpy() > 0))
        rows, columns = (
            [(page, user_counts[page]) for page in axis]
            for axis in (tile.rows, tile.columns)
        )
        yield _top_k_per_row(tile.shared, rows, columns, top)
        if tile.rows.keys() != tile.columns.keys():
            yield _top_k_per_row(tile.shared.T, columns, rows, top)

    rank_window = Window.partitionBy("web_pageid").orderBy(
        F.desc("similarity"), "related_pageid"
    )
    return (
        terms.groupBy(*_TILE_KEYS, "lot")
        .applyInArrow(pre_aggregate_terms, _TERMS_SCHEMA)
        .join(
            broadcast_if_small(audience_sizes), F.col("pages")[0] == F.col("web_pageid")
        )
        .drop("web_pageid")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(compute_tile_top_k, _RELATED_PAGES_SCHEMA)
        .withColumn("related_rank", F.row_number().over(rank_window))
        .filter(F.col("related_rank") <= top)
        .select(
            "web_pageid", "related_rank", "related_pageid", "shared_users", "similarity"
        )
    )


class _CooccurrenceTile:
    """Accumulates terms into the co-occurrence matrix ``shared``. ``rows`` and ``columns`` map page ids to indices."""

    def __init__(self) -> None:
        self.rows = {}
        self.columns = {}
        self.shared = np.zeros((0, 0))

    def add(self, batch: pa.RecordBatch) -> None:
        for start in range(0, len(batch), _TERM_BATCH_SIZE):
            terms = batch.slice(start, _TERM_BATCH_SIZE)
            counts = (
                terms["users"].flatten().to_numpy()
                if "users" in terms.column_names
                else 1
            )
            total = _to_dense_matrix(terms["pages"], 1, self.rows).T @ _to_dense_matrix(
                terms["others"], counts, self.columns
            )
            total[: self.shared.shape[0], : self.shared.shape[1]] += self.shared
            self.shared = total

    def as_terms(self) -> dict[str, pa.Array]:
        """Return one term per page. ``others`` is empty for pages that appear only in the columns."""
        pages = [*self.rows, *(page for page in self.columns if page not in self.rows)]
        row_idx, col_idx = self.shared.nonzero()
        page_offsets = np.arange(len(pages) + 1, dtype=np.int32)
        row_offsets = np.searchsorted(row_idx, page_offsets).astype(np.int32)
        return {
            "pages": pa.ListArray.from_arrays(
                page_offsets, pa.array(pages, pa.int64())
            ),
            "others": pa.ListArray.from_arrays(
                row_offsets,
                pa.array(list(self.columns), pa.int64()).take(col_idx.copy()),
            ),
            "users": pa.ListArray.from_arrays(
                row_offsets, self.shared[row_idx, col_idx].astype(np.int64)
            ),
        }


def _to_dense_matrix(
    page_lists: pa.ListArray, values: np.ndarray | int, page_index: dict[int, int]
) -> np.ndarray:
    """Build a matrix of ``values`` with a row per list and a column per page, adding new pages to ``page_index``."""
    unique_pages, inverse = np.unique(
        page_lists.flatten().to_numpy(), return_inverse=True
    )
    col_idx = [
        page_index.setdefault(page, len(page_index)) for page in unique_pages.tolist()
    ]
    matrix = np.zeros((len(page_lists), len(page_index)))
    matrix[
        np.repeat(np.arange(len(page_lists)), page_lists.value_lengths()),
        np.array(col_idx)[inverse],
    ] = values
    return matrix


def _top_k_per_row(
    overlap: np.ndarray, rows: list, columns: list, top: int
) -> pa.RecordBatch:
    (pages, user_counts), (other_pages, other_user_counts) = (
        np.array(rows).T,
        np.array(columns).T,
    )
    similarity = (
        overlap
        / (user_counts[:, None] + other_user_counts - overlap)
        * (pages[:, None] != other_pages)
    )
    top_idx = np.lexsort((np.broadcast_to(other_pages, overlap.shape), -similarity))[
        :, :top
    ]
    row_idx, rank_idx = np.nonzero(np.take_along_axis(similarity, top_idx, axis=1))
    cell_idx = row_idx, top_idx[row_idx, rank_idx]
    values = [
        pages[row_idx],
        other_pages[cell_idx[1]],
        overlap[cell_idx].astype(np.int64),
        similarity[cell_idx],
    ]
    return pa.record_batch(
        values, ["web_pageid", "related_pageid", "shared_users", "similarity"]
    )
