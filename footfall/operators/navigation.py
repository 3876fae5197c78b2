"""Page-to-page transition metrics."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import share_of_total
from footfall.operators.visits import VISIT_GAP, time_bucket
from footfall.plans.partitioning import materialize_in_small_tasks


def page_flows(views: DataFrame, gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """Count transitions (``moves``) and distinct ``users`` per ``from_pageid`` and ``to_pageid``.

    ``move_share`` is the pair's share of all transitions from the source page. Visit entries have a null
    source and exits a null target. Views with null fields are dropped, duplicates are removed, and
    timestamp ties are broken by page id.

    Transitions are first computed within each time bucket. Only each bucket's first and last views are then
    sorted per user, which avoids skewing a single task with all of a bot's views.
    """
    time = F.col("event_date")
    page = F.col("web_pageid")
    bucket_window = Window.partitionBy("user_id", time_bucket(time, gap)).orderBy(
        time, page
    )
    adjacent_pages = {
        "before": F.lag(page).over(bucket_window),
        "after": F.lead(page).over(bucket_window),
    }
    distinct_views = (
        views.select("user_id", time.cast("timestamp_ntz"), page).dropna().distinct()
    )
    sequenced_views = materialize_in_small_tasks(
        distinct_views.withColumns(adjacent_pages), "page-steps"
    )

    user_window = Window.partitionBy("user_id").orderBy(time, page)
    boundary_views = sequenced_views.filter(
        "before IS NULL OR after IS NULL"
    ).withColumns(
        {
            "origin": F.when(
                time - F.lag(time).over(user_window) <= F.lit(gap),
                F.lag(page).over(user_window),
            ),
            "leaves": F.coalesce(
                F.lead(time).over(user_window) - time > F.lit(gap), F.lit(True)
            ),
        }
    )
    bucket_entry = F.when(
        F.isnull("before"),
        F.struct(F.col("origin").alias("source"), page.alias("target")),
    )
    visit_exit = F.when(
        F.col("leaves"), F.struct(page.alias("source"), F.lit(None).alias("target"))
    )
    transitions = (
        sequenced_views.filter(F.isnotnull("before"))
        .select(
            "user_id", F.col("before").alias("from_pageid"), page.alias("to_pageid")
        )
        .union(
            boundary_views.select(
                "user_id", F.inline(F.array_compact(F.array(bucket_entry, visit_exit)))
            )
        )
        .groupBy("from_pageid", "to_pageid")
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
        .withColumn("move_share", share_of_total("moves", "from_pageid"))
    )
    return materialize_in_small_tasks(transitions, "page-moves")
