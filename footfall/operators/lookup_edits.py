"""Page types as a slowly changing dimension.

An edit assigns a page a single type, or removes it from the lookup, effective from ``valid_from``. Among
edits with the same ``valid_from``, the highest ``edit_id`` takes precedence.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import dated_before, event_day
from footfall.operators.enrich import has_type, page_listings
from footfall.plans.lineage import materialize
from footfall.plans.sizing import broadcast_if_small


def apply_edits(lookup: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each page's latest edit as an upsert or delete, replacing all of that page's lookup rows."""
    latest_edit = F.max(F.struct("valid_from", "edit_id", "is_removal", "webpage_type"))
    edited_pages = edits.groupBy("web_pageid").agg(latest_edit.alias("edit"))
    upserts = edited_pages.filter(~F.col("edit.is_removal")).select(
        "web_pageid", "edit.webpage_type"
    )
    return lookup.join(edited_pages, "web_pageid", "left_anti").unionByName(upserts)


def listing_changes(old_lookup: DataFrame, new_lookup: DataFrame) -> DataFrame:
    """Return each page and type in either lookup, with its new ``listings`` count and whether it changed."""
    combined_df = old_lookup.withColumn("is_new", F.lit(False)).unionByName(
        new_lookup.withColumn("is_new", F.lit(True))
    )
    return combined_df.groupBy("web_pageid", "webpage_type").agg(
        F.count_if("is_new").alias("listings"),
        (F.count_if("is_new") != F.count_if(~F.col("is_new"))).alias("is_changed"),
    )


def typed_views_as_of(
    views: DataFrame,
    lookup: DataFrame,
    edits: DataFrame,
    page_types: Sequence[str],
    before: dt.date,
) -> DataFrame:
    """Return typed views using the page type in effect at each view's event time.

    This as-of join neither sorts nor shuffles the views. Each page's history is split into validity periods
    and bucketed by month, so a view is only compared with periods in its own month, however often the page
    was edited. Views before the first edit or after the last are clamped to that edit's month.
    """
    edit_month = _month_no("valid_from")
    month_bounds = edits.groupBy("web_pageid").agg(
        F.min(edit_month).alias("first_month"), F.max(edit_month).alias("last_month")
    )
    clamped_month = F.least(
        F.greatest(_month_no("event_date"), "first_month"), "last_month"
    )
    # Spark cannot estimate the size of the periods, so materialize them to get accurate size statistics.
    periods = materialize(
        _type_periods(lookup, edits).filter(has_type(page_types)), "type-periods"
    )
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= F.col("event_date"))
    has_not_ended = F.isnull("valid_to") | (F.col("event_date") < F.col("valid_to"))
    return (
        views.filter(dated_before(before))
        .join(broadcast_if_small(month_bounds), "web_pageid", "left")
        .withColumn(
            "month_no", F.when(F.isnull("first_month"), 0).otherwise(clamped_month)
        )
        .join(broadcast_if_small(periods), ["web_pageid", "month_no"])
        .filter(has_started & has_not_ended)
        .select(
            "user_id",
            event_day().alias("event_date"),
            "webpage_type",
            F.col("listings").alias("views"),
        )
    )


def _type_periods(lookup: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per page, type, validity period and month in that period. Unedited pages use month 0."""
    first_edits = edits.groupBy("web_pageid").agg(F.min("valid_from").alias("valid_to"))
    initial_periods = page_listings(lookup).join(first_edits, "web_pageid", "left")

    edit_window = Window.partitionBy("web_pageid").orderBy("valid_from", "edit_id")
    edit_periods = (
        edits.withColumn("valid_to", F.lead("valid_from").over(edit_window))
        .filter(
            ~F.col("is_removal") & ~F.col("valid_from").eqNullSafe(F.col("valid_to"))
        )
        .select(
            "web_pageid",
            "webpage_type",
            F.lit(1).alias("listings"),
            "valid_from",
            "valid_to",
        )
    )

    start_month = _month_no("valid_from")
    end_month = _month_no("valid_to")
    months = F.sequence(
        F.coalesce(start_month, end_month, F.lit(0)),
        F.coalesce(end_month, start_month, F.lit(0)),
    )
    return initial_periods.unionByName(
        edit_periods, allowMissingColumns=True
    ).withColumn("month_no", F.explode(months))


def _month_no(column_name: str) -> Column:
    return F.year(column_name) * 12 + F.month(column_name)
