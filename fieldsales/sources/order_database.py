"""Order lines from the typed tables of an order database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.columns import AMOUNT_TYPE
from fieldsales.session import by_key


def typed_order_lines(items: DataFrame, orders: DataFrame, shops: DataFrame, sellers: DataFrame, teams: DataFrame) -> DataFrame:
    """One line for each item: ``employee, shop, order_date, order_value``.

    ``items``: ``order_id, seller_id, amount``; ``orders``: ``order_id, shop_id, ordered_at``; ``shops``: ``shop_id, shop``;
    ``sellers``: ``seller_id, team_id``; ``teams``: ``team_id, employee``.  Keys are unique in all but
    ``items``.  A missing partner leaves its fields null, and the item stays.  Amounts are rounded to cents, halves
    away from zero; one that is no number or too large is null.  All else is taken as typed.

    Items without an order are put beside the join, so that many of them do not meet in one task.
    """
    placed = orders.where("order_id is not null").join(shops, "shop_id", "left").select("order_id", "shop", F.to_date("ordered_at").alias("order_date"))
    staff = sellers.where("seller_id is not null").join(teams, "team_id", "left").select("seller_id", "employee")
    sold = items.select("order_id", "seller_id", F.round(F.col("amount").try_cast("decimal(38,10)"), 2).try_cast(AMOUNT_TYPE).alias("order_value"))
    known = by_key(sold.where("order_id is not null"), "order_id").join(placed, "order_id", "left")
    lone = sold.where("order_id is null").select("*", F.lit(None).cast("string").alias("shop"), F.lit(None).cast("date").alias("order_date"))
    return known.unionByName(lone).join(staff, "seller_id", "left").select("employee", "shop", "order_date", "order_value")
