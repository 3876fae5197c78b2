"""Label propagation through shared users, to suggest types for pages with missing or conflicting types."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.lineage import cached, materialize
from footfall.plans.partitioning import use_small_tasks, repartition_for_fan_out
from footfall.plans.sizing import broadcast_if_small

# Pack up to this many type scores into each row to avoid replicating every edge per type.
_TYPES_PER_BLOCK = 32


def known_types(lookup: DataFrame) -> DataFrame:
    """Return the pages with exactly one distinct non-null, non-empty type in the lookup."""
    return (
        lookup.filter(F.col("webpage_type") != "")
        .groupBy("web_pageid")
        .agg(
            F.min("webpage_type").alias("webpage_type"),
            F.max("webpage_type").alias("last_type"),
        )
        .filter(F.col("webpage_type") == F.col("last_type"))
        .drop("last_type")
    )


def propagate_types(views: DataFrame, lookup: DataFrame, iterations: int) -> DataFrame:
    """Run label propagation on the user-page graph and return the positive scores of unlabeled pages.

    A labeled page scores 1 for its type, and unlabeled pages start at 0. Each iteration assigns every user
    the mean scores of their pages, then every unlabeled page the mean scores of its users.

    Contributions from labeled pages are constant, so they are computed once and only edges to unlabeled
    pages are iterated. Scores always propagate through users, so page pairs are never generated.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    type_index = F.row_number().over(Window.orderBy("webpage_type")) - 1
    types = lookup.select("webpage_type").filter(F.col("webpage_type") != "").distinct()
    types = broadcast_if_small(types.withColumn("type_no", type_index))
    labeled_pages = materialize(
        known_types(lookup).join(types, "webpage_type").drop("webpage_type"),
        "known-pages",
    )

    num_types = max(types.count(), 1)
    block_size = min(num_types, _TYPES_PER_BLOCK)
    with use_small_tasks(views):
        scores = _iterate(
            _build_flows(views, labeled_pages),
            math.ceil(num_types / block_size),
            block_size,
            iterations,
        )
    return (
        scores.select(
            "web_pageid", "block", F.posexplode("scores").alias("place", "score")
        )
        .filter(F.col("score") > 0)
        .join(types, F.col("type_no") == F.col("block") * block_size + F.col("place"))
        .select("web_pageid", "webpage_type", "score")
    )


def _iterate(
    flows: DataFrame, blocks: int, block_size: int, iterations: int
) -> DataFrame:
    """Compute each unlabeled page's ``scores``, as one array per ``block`` of ``block_size`` types."""

    def aggregate_per_type(sql_template: str) -> Column:
        expressions = ", ".join(
            sql_template.format(score=f"scores[{i}]") for i in range(block_size)
        )
        return F.expr(f"array({expressions}) AS scores")

    mean_over_pages = aggregate_per_type(
        "sum({score} * weight) OVER (PARTITION BY is_pooled, reader, block)"
    )
    mean_over_users = aggregate_per_type("sum({score}) / sum(users)")

    type_index = F.col("type_no")
    weights = F.array_insert(
        F.array_repeat(F.lit(0.0), block_size - 1),
        type_index % block_size + 1,
        F.col("weight"),
    )
    shares = flows.filter(type_index.isNotNull()).select(
        "web_pageid",
        F.floor(type_index / block_size).alias("block"),
        weights.alias("scores"),
    )
    labeled_contributions = materialize(
        flows.groupBy("web_pageid")
        .agg(F.sum("users").alias("users"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .unionByName(shares, allowMissingColumns=True)
        .groupBy("web_pageid", "block")
        .agg(aggregate_per_type("sum({score})"), F.sum("users").alias("users")),
        "known-shares",
    )
    scores = labeled_contributions.groupBy("web_pageid", "block").agg(mean_over_users)
    # An edge has four columns, but gains one score per type before it is sorted.
    with cached(
        _partition_edges_by_reader(flows, fan_out=1 + blocks * block_size / 4)
    ) as edges:
        for _ in range(1, iterations):
            scores = (
                edges.join(
                    broadcast_if_small(materialize(scores, "page-scores")), "web_pageid"
                )
                .select("web_pageid", "block", mean_over_pages)
                .unionByName(labeled_contributions, allowMissingColumns=True)
                .groupBy("web_pageid", "block")
                .agg(mean_over_users)
            )
        return materialize(scores, "page-scores")


def _partition_edges_by_reader(flows: DataFrame, fan_out: float) -> DataFrame:
    """Partition edges by reader once for all iterations. A reader has at most one edge per unlabeled page."""
    # Users with a single unlabeled page only propagate its scores back to it, so they share one key per page.
    reader_keys = {
        "is_pooled": F.isnull("user_id"),
        "reader": F.coalesce("user_id", "web_pageid"),
    }
    edges = (
        flows.filter(F.isnull("type_no"))
        .withColumns(reader_keys)
        .select(*reader_keys, "web_pageid", "weight")
    )
    return repartition_for_fan_out(edges, *reader_keys, fan_out=fan_out)


def _build_flows(views: DataFrame, labeled_pages: DataFrame) -> DataFrame:
    """Build each unlabeled page's label contributions and edges. ``users`` sums to the page's user count.

    A row with a type holds the fraction of each user's pages labeled with that type, summed over the page's
    users. A row without a type is an edge, weighted by the inverse of the user's page count. Edges of users
    with no other unlabeled page are summed into one row with a null ``user_id``.
    """
    edges = (
        views.select("user_id", "web_pageid")
        .filter(F.isnotnull("user_id") & F.isnotnull("web_pageid"))
        .distinct()
        .join(broadcast_if_small(labeled_pages), "web_pageid", "left")
    )
    is_unlabeled = F.isnull("type_no")
    user_window = Window.partitionBy("user_id")
    user_type_counts = (
        edges.groupBy("user_id", "type_no")
        .agg(F.count("*").alias("pages"))
        .withColumns(
            {
                "degree": F.sum("pages").over(user_window),
                "matters": F.bool_or(is_unlabeled).over(user_window),
            }
        )
        .filter("matters")
    )
    unpooled_user_id = F.when(is_unlabeled & (F.col("pages") > 1), F.col("user_id"))
    return materialize(
        edges.filter(is_unlabeled)
        .drop("type_no")
        .join(user_type_counts, "user_id")
        .groupBy("web_pageid", "type_no", unpooled_user_id.alias("user_id"))
        .agg(
            F.sum(
                F.when(is_unlabeled, 1).otherwise(F.col("pages")) / F.col("degree")
            ).alias("weight"),
            F.count_if(is_unlabeled).alias("users"),
        ),
        "page-flows",
    )
