"""Near-duplicate detection by SimHash, with a grid join on the bit counts of fingerprint segments.

A fingerprint is cut into segments, and the numbers of ones in them are its coordinates. Flipping a bit moves
one coordinate by one, so the Manhattan distance of two points never exceeds the Hamming distance of their
fingerprints. A range join on the points therefore misses no link, and an exact check removes the rest.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.common.arrays import lengths_to_bounds, run_indices, concat_ranges
from footfall.llm.common.components import LINKS, connected_components, spanning_edges
from footfall.llm.common.hashing import xxh64
from footfall.llm.common.tables import (
    KEY,
    to_keyed_rows,
    to_keyed_texts,
    checkpoint_rows,
    select_texts,
    exclude_by_key,
)
from footfall.llm.common.tasks import map_texts
from footfall.llm.common.words import split_words
from footfall.plans.sizing import broadcast_if_small
from footfall.plans.workers import add_package_to_worker_path

_POINTS_PER_CELL = 64
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Per document: ``doc_id``, its ``fingerprint`` (64 bits in a ``bigint``) and its ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and a component is
    named by the least ``doc_id`` that links lead to; that is null only if none of its rows has an id. Null
    and empty texts have the fingerprint zero and are linked like any other, and every shingle of a long
    text counts. Repeated rows each get a row, other columns are ignored, and an empty table gives no rows.
    """
    members = _component_members(to_keyed_texts(docs), shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """The first document of each of the ``near_duplicate_groups``, unchanged. Of repeated rows, one stays."""
    rows = to_keyed_rows(docs)
    members = _component_members(select_texts(rows), shingle_words, max_distance)
    return exclude_by_key(rows, members.filter("id != first.id OR copy != first.copy"))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Each bit is the majority over the XXH64 of all shingles, with A to Z in lower case; a tie gives 0.

    A text with too few words for a shingle is its own only shingle.
    """
    words = split_words(pc.ascii_lower(texts)).single_spaced()
    width = np.minimum(words.counts, shingle_words)
    shingles = np.where(width > 0, words.counts - width + 1, 0)
    text = run_indices(lengths_to_bounds(shingles))
    first = concat_ranges(words.bounds[:-1], shingles)
    hashes = xxh64(words.data, words.starts[first], words.ends[first + width[text] - 1])

    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    row = text * 256
    seen = (
        np.bincount(row + octet, minlength=len(texts) * 256).reshape(-1, 256)
        for octet in octets.T
    )
    ones = np.hstack([counts.astype(np.float64) @ _BITS_OF_BYTE for counts in seen])
    return (
        np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def link_fingerprints(
    distinct: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    tile_points: int = 1024,
) -> DataFrame:
    """Links ``(a, b)`` that connect a table's ``fingerprint`` values as all pairs within the distance would.

    Wider segments give fewer dimensions but say less: all counts together tell fingerprints apart as well
    as 45 bits would for segments of 2 bits, 30 for 4 and 19 for 8.

    A cell of over ``tile_points`` points, as a flood of near copies makes, is dealt into slices of about that
    size, and no task searches more than two at a time. Tasks emit spanning links only, never all pairs.
    """
    if segment_bits not in (2, 4, 8) or not 0 <= max_distance < 64 // segment_bits:
        raise ValueError(
            "segments have 2, 4 or 8 bits, and there must be more of them than max_distance"
        )
    add_package_to_worker_path(distinct.sparkSession)

    grids = _grid_masks(distinct.count(), max_distance, segment_bits)
    points = distinct.select("fingerprint", _point_column(segment_bits).alias("point"))
    placed = points.select(
        "fingerprint", "point", F.explode(F.lit(grids)).alias("grid")
    ).select(
        "fingerprint",
        F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid"))).alias("cell"),
    )
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_points).alias("slices")
    )
    crowded = checkpoint_rows(sizes.filter("slices > 1"), "crowded-cells")

    search = partial(
        _search_tiles, max_distance=max_distance, segment_bits=segment_bits
    )
    roomy = placed.join(broadcast_if_small(crowded), "cell", "left_anti")
    links = search(roomy.withColumnRenamed("cell", "tile"))
    if crowded.isEmpty():
        return links

    crowds = checkpoint_rows(placed.join(broadcast_if_small(crowded), "cell"), "crowds")
    in_slices = checkpoint_rows(
        search(crowds.withColumn("tile", F.xxhash64("cell", _slice_id("slices")))),
        "slice-links",
    )
    return links.union(in_slices).union(
        search(_unresolved_tiles(_with_components(crowds, in_slices), tile_points))
    )


def embed(values: np.ndarray, segment_bits: int) -> np.ndarray:
    """The points of unsigned fingerprints, with each segment's count written in unary in its place.

    In this form, the Manhattan distance of two points is the number of bits in which they differ.
    """
    points = np.zeros_like(values)
    for shift in range(0, 64, segment_bits):
        count = np.bitwise_count(values >> shift & (1 << segment_bits) - 1)
        points |= (np.uint64(1) << count) - np.uint64(1) << shift
    return points


def _point_column(segment_bits: int) -> Column:
    """``embed`` as an expression over ``fingerprint``."""
    count = f"bit_count(shiftright(fingerprint, {{0}}) & {(1 << segment_bits) - 1})"
    unary = f"shiftleft(shiftleft(1L, {count}) - 1, {{0}})"
    return F.expr(
        " | ".join(unary.format(shift) for shift in range(0, 64, segment_bits))
    )


def _grid_masks(points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Bit masks of the dimensions that each grid divides. Two points in range share a cell of some grid.

    The dimensions are dealt into ``max_distance + spare`` groups. Points in range differ in at most
    ``max_distance`` of them, so one grid for every choice of ``spare`` groups is enough. More points get
    more and finer grids, which keeps cells small and changes no result.
    """
    dimensions = 64 // segment_bits
    same_count = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    most = dimensions - max_distance

    def points_per_cell(spare: int) -> float:
        return points * same_count ** (dimensions * spare / (max_distance + spare))

    spare = min(
        range(min(2, most), most + 1),
        key=lambda spare: math.comb(max_distance + spare, spare)
        * (_POINTS_PER_CELL + points_per_cell(spare)),
    )
    segments = [
        (1 << segment_bits) - 1 << shift for shift in range(0, 64, segment_bits)
    ]
    groups = [
        sum(segments[first :: max_distance + spare])
        for first in range(max_distance + spare)
    ]
    return (
        np.array([sum(chosen) for chosen in combinations(groups, spare)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _slice_id(slices: str) -> Column:
    return F.pmod(F.xxhash64("cell", "fingerprint"), F.col(slices))


def _unresolved_tiles(crowds: DataFrame, tile_points: int) -> DataFrame:
    """Points of crowded cells in tiles, so that any two whose link could still join components share one.

    Links within slices already connect nearly all of a flood. A cell's largest component, its core, gains
    nothing from further links among its own points, so only the strays are paired with every slice.
    """
    components = crowds.groupBy("cell", "component").count()
    cells = components.groupBy("cell").agg(
        F.max(F.struct("count", "component"))["component"].alias("core"),
        F.ceil(F.max("count") / tile_points).alias("core_slices"),
        F.ceil((F.sum("count") - F.max("count")) / tile_points).alias("stray_slices"),
    )
    undecided = broadcast_if_small(
        checkpoint_rows(cells.filter("stray_slices > 0"), "undecided-cells")
    )

    # The slices of the strays are numbered first.
    in_core = F.col("component") == F.col("core")
    strays = F.col("stray_slices")
    own = F.when(in_core, strays + _slice_id("core_slices")).otherwise(
        _slice_id("stray_slices")
    )
    partners = F.when(in_core, strays).otherwise(strays + F.col("core_slices"))
    paired = crowds.join(undecided, "cell").select(
        "cell",
        "fingerprint",
        own.alias("own"),
        F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"),
    )
    return paired.withColumn(
        "tile", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    )


def _search_tiles(points: DataFrame, max_distance: int, segment_bits: int) -> DataFrame:
    """Spanning links between the close fingerprints of each ``tile``."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sweep = partial(
            _close_pairs, max_distance=max_distance, segment_bits=segment_bits
        )
        return spanning_edges(
            pairs for batch in batches for pairs in sweep(batch["members"])
        )

    tiles = points.select("tile", "fingerprint").repartition("tile").groupBy("tile")
    members = tiles.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return members.filter(F.size("members") > 1).mapInArrow(search, LINKS)


def _close_pairs(
    tiles: pa.ListArray, max_distance: int, segment_bits: int
) -> Iterator[np.ndarray]:
    """Sweep each tile in order of the sum of coordinates, which differs by no more than the points do."""
    values = tiles.flatten().to_numpy().view(np.uint64)
    position = run_indices(
        lengths_to_bounds(tiles.value_lengths().to_numpy())
    ) * 128 + np.bitwise_count(values)
    order = np.argsort(position)
    values, position = values[order], position[order]
    points = embed(values, segment_bits)

    left = np.arange(len(values))
    reach = np.searchsorted(position, position + max_distance, side="right") - left
    for ahead in range(1, reach.max(initial=0)):
        left = left[reach[left] > ahead]
        in_range = left[
            np.bitwise_count(points[left] ^ points[left + ahead]) <= max_distance
        ]
        linked = in_range[
            np.bitwise_count(values[in_range] ^ values[in_range + ahead])
            <= max_distance
        ]
        if len(linked):
            yield np.stack([values[linked], values[linked + ahead]]).view(np.int64)


def _with_components(points: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``component``, which two fingerprints share if and only if the links connect them."""
    # On a single bigint this hash is one-to-one. It scatters the names, which keeps the passes few.
    components = connected_components(
        links.select(*(F.xxhash64(end).alias(end) for end in links.columns))
    )
    labelled = points.withColumn("node", F.xxhash64("fingerprint")).join(
        components, "node", "left"
    )
    return checkpoint_rows(
        labelled.withColumn("component", F.coalesce("component", "node")).drop("node"),
        "labelled",
    )


def _component_members(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Each document's key, id and fingerprint, with the key and id of the ``first`` of its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def sign(batch: pa.RecordBatch) -> dict:
        names = {name: batch[name] for name in (*KEY, "doc_id")}
        return {
            **names,
            "fingerprint": compute_fingerprints(batch["text"], shingle_words),
        }

    schema = "id bigint, copy bigint, doc_id bigint, fingerprint bigint"
    signed = checkpoint_rows(map_texts(texts, sign, schema), "fingerprints")
    # Copies meet here as partial minima, and take part in the join as one point.
    firsts = signed.groupBy("fingerprint").agg(
        F.min(F.struct(*KEY, "doc_id")).alias("first")
    )
    distinct = checkpoint_rows(firsts, "distinct-fingerprints")

    labelled = _with_components(distinct, link_fingerprints(distinct, max_distance))
    leaders = checkpoint_rows(
        labelled.groupBy("component").agg(F.min("first").alias("first")), "leaders"
    )
    led = (
        labelled.select("fingerprint", "component")
        .join(leaders, "component")
        .drop("component")
    )
    return signed.join(led, "fingerprint")
