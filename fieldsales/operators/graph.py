"""Connected components, and the employee-shop clusters (overlapping territories) built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.session import work_dir


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Give every node of ``edges`` the smallest node of its component: columns ``node, component``.

    Nodes hook onto their least neighbour in a random order of the nodes,
    and the graph shrinks to the nodes hooked onto, until no edge is left.
    The random order makes the number of rounds grow with the logarithm of
    the longest chain, whatever the names along it.  Edges with a null end
    are ignored; a node linked only to itself is its own component.  Each
    round is checkpointed, so a lost executor costs one round at most.
    """
    work_dir(edges.sparkSession)
    keyed = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.struct(F.xxhash64(left).alias("order"), F.col(left).alias("id")).alias("a"),
        F.struct(F.xxhash64(right).alias("order"), F.col(right).alias("id")).alias("b"),
    )
    pairs = keyed.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    rounds = []
    while not pairs.isEmpty():
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")).checkpoint()
        rounds.append(hooks)
        ends = pairs.join(hooks.withColumnRenamed("to", "p"), "a").join(hooks.toDF("b", "q"), "b")
        pairs = (
            ends.where(F.col("p") != F.col("q"))
            .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
            .distinct()
            .checkpoint()
        )
    if not rounds:
        return keyed.select(F.col("a.id").alias("node"), F.col("b.id").alias("component"))
    roots = rounds.pop()
    while rounds:
        later = roots.toDF("to", "root")
        roots = rounds.pop().join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    roots = roots.select(F.col("a.id").alias("node"), F.col("to.id").alias("root")).checkpoint()
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(least, "root").select("node", "component")


def employee_shop_components(lines: DataFrame) -> DataFrame:
    """Cluster employees connected through shared shops.

    Each shop links all its employees to the first of them by name, so a
    shop adds as many links as it has employees; the clusters are the
    connected components of those links.
    """
    work_dir(lines.sparkSession)
    served = lines.where(F.col("employee").isNotNull()).select("employee", "shop").distinct().checkpoint()
    shops = served.where(F.col("shop").isNotNull())
    first = shops.groupBy("shop").agg(F.min("employee").alias("first_employee"))
    links = shops.join(first, "shop").select("employee", "first_employee").distinct()
    clusters = connected_components(links, "employee", "first_employee").toDF("employee", "component_id")
    labels = (
        served.select("employee")
        .distinct()
        .join(clusters, "employee", "left")
        .select("employee", F.coalesce("component_id", "employee").alias("component_id"))
        .checkpoint()
    )
    employees = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_employees"))
    shop_counts = (
        first.join(labels.withColumnRenamed("employee", "first_employee"), "first_employee")
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("component_shops"))
    )
    return (
        labels.join(employees, "component_id")
        .join(shop_counts, "component_id", "left")
        .select(
            "employee",
            "component_id",
            "component_employees",
            F.coalesce("component_shops", F.lit(0)).cast("bigint").alias("component_shops"),
        )
    )
