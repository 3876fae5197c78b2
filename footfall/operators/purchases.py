"""Convert purchases to typed views, so that user and page type metrics apply to customers and product types."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import dated_before, event_day
from footfall.plans.sizing import broadcast_if_small


def typed_purchases(
    order_lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    labels: Mapping[str, str],
    cutoff_date: dt.date,
) -> DataFrame:
    """Return one typed view per order and requested product type, with its order line count as ``views``.

    ``order_lines`` has ``order_id`` and ``product_id``; ``orders`` has ``order_id``, ``user_id`` and
    ``event_date``; ``products`` has ``product_id`` and ``product_type``. ``labels`` maps each requested
    product type to its name in the result.

    All three tables may be large. Order lines are aggregated per order before the join with ``orders``,
    reusing the shuffle that the join requires, so even a bulk order joins as a single row.
    """
    product_type = F.col("product_type")
    type_counts = (
        F.struct(
            F.lit(label).alias("webpage_type"),
            F.count_if(product_type == name).alias("views"),
        )
        for name, label in labels.items()
    )
    return (
        order_lines.join(
            broadcast_if_small(products.filter(product_type.isin(*labels))),
            "product_id",
        )
        .groupBy("order_id")
        .agg(F.array(*type_counts).alias("counts"))
        .join(orders.filter(dated_before(cutoff_date)), "order_id")
        .select("user_id", event_day().alias("event_date"), F.inline("counts"))
        .filter(F.col("views") > 0)
    )
