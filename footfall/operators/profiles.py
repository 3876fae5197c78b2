"""Log profiling: the distribution of views across users, years and page types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import event_day
from footfall.functions.measures import share_of_total
from footfall.operators.enrich import filter_identified, page_listings, typed_views
from footfall.plans.sizing import broadcast_if_small


def events_per_user(views: DataFrame) -> DataFrame:
    """Build a histogram of views per identified user, with each bin's share of users and views.

    A log of n views has fewer than sqrt(2n) distinct counts, so the result is always small.
    """
    return (
        filter_identified(views)
        .groupBy("user_id")
        .agg(F.count("*").alias("views_per_user"))
        .groupBy("views_per_user")
        .agg(F.count("*").alias("users"), F.sum("views_per_user").alias("views"))
        .withColumns(
            {
                "user_share": share_of_total("users"),
                "view_share": share_of_total("views"),
            }
        )
        .drop("views")
    )


def events_per_year(views: DataFrame) -> DataFrame:
    """Count views, users and active days per calendar year. Null dates are grouped under a null year."""
    return (
        views.groupBy(F.year(event_day()).alias("event_year"))
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct(event_day()).alias("active_days"),
        )
        .withColumn("view_share", share_of_total("views"))
    )


def type_share(views: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count views, users and viewed pages per page type. Lookup rows with a null type form their own group."""
    return (
        views.join(broadcast_if_small(page_listings(lookup)), "web_pageid")
        .groupBy("webpage_type")
        .agg(
            F.sum("listings").alias("views"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("web_pageid").alias("pages"),
        )
        .withColumn("view_share", share_of_total("views"))
    )


def type_mix(views: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count each type's users by number of distinct types viewed, which shows how sparse a wide result is."""
    return (
        typed_views(filter_identified(views), lookup)
        .select("user_id", "webpage_type")
        .distinct()
        .withColumn("types_per_user", F.count("*").over(Window.partitionBy("user_id")))
        .groupBy("webpage_type", "types_per_user")
        .agg(F.count("*").alias("users"))
        .withColumn("user_share", share_of_total("users", "webpage_type"))
    )


def repeated_rows(views: DataFrame) -> DataFrame:
    """Count distinct rows by number of occurrences, along with the extra rows their duplicates add."""
    return (
        views.groupBy("user_id", "event_date", "web_pageid")
        .agg(F.count("*").alias("copies"))
        .groupBy("copies")
        .agg(
            F.count("*").alias("distinct_rows"),
            F.count_distinct("user_id").alias("users"),
        )
        .withColumn("surplus_rows", F.col("distinct_rows") * (F.col("copies") - 1))
    )


def heaviest_users(views: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` users by view count (usually bots and shared accounts), breaking ties by lowest id.

    Distinct day and page counts are expensive, so a second pass computes them for these users only.
    """
    sort_keys = (F.desc("views"), "user_id")
    # This aggregation feeds both the top users and the total. Null user ids sort last and never match the join.
    view_counts = views.groupBy("user_id").agg(F.count("*").alias("views"))
    top_users = (
        view_counts.orderBy(F.isnull("user_id"), *sort_keys)
        .limit(top)
        .select("user_id")
    )
    return (
        views.join(broadcast_if_small(top_users), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct(event_day()).alias("active_days"),
            F.count_distinct("web_pageid").alias("pages"),
        )
        .select(
            "user_id",
            F.row_number().over(Window.orderBy(*sort_keys)).alias("user_rank"),
            "views",
            (F.col("views") / view_counts.agg(F.sum("views")).scalar()).alias(
                "view_share"
            ),
            "active_days",
            "pages",
        )
    )
