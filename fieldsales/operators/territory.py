"""Nearest shops on the globe, and new hands for shops that nobody looks after.

Places are points on a unit sphere in space, where neither the poles nor the date line is special.  Space
is cut into cells.  A search looks at the cells around a place first, and at all others only if none of these can hold
the nearest shop.  It goes down from large cells to small ones, and drops a cell once another shop is known
to be nearer than all of it; so a place beside a city meets few of the city's shops.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.session import stored

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
#: Searches, from near to far: cells have an edge of ``2 ** -depth`` earth radii, and so many are looked at in each direction.
RINGS = ((6, 1), (0, 2))
#: Cells with more places than this are looked at in parts, whose edges are a quarter as long.
CELL_PLACES = 64
STEP, DEEPEST = 2, 24


def _located(shops: DataFrame) -> DataFrame:
    """Shops with a usable location, and where that is in space."""
    lat, lon = F.radians("location.lat"), F.radians("location.lon")
    usable = shops.where("location.lat between -90 and 90 and location.lon between -180 and 180")
    return usable.select(
        "shop_id", "assigned_employee_id", lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def distance_km(a: str, b: str) -> Column:
    """The great-circle distance between two places, structs of ``lat`` and ``lon`` in radians."""
    lat, lon = (F.sin((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2) for c in ("lat", "lon"))
    square = lat * lat + F.cos(f"{a}.lat") * F.cos(f"{b}.lat") * lon * lon
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _cell(place: str, depth: int) -> list[Column]:
    return [F.floor((F.col(f"{place}.{c}") + 1) * 2.0**depth).alias(f"c{c}") for c in AXES]


def _square(differences: list[Column]) -> Column:
    return reduce(Column.__add__, [d * d for d in differences])


def _search(asking: DataFrame, places: DataFrame, depth: int, reach: int) -> DataFrame:
    """``shop_id, km, nearest``: the nearest of ``places`` in the cells around each asking place.

    Both joins are merge joins: a place is repeated for every cell around it, which neither the size of its file nor
    the planner's estimate shows, so a broadcast could fill the driver's memory.
    """
    cells, answers = [f"c{c}" for c in AXES], []
    near = asking.select("asking", *_cell("asking", depth), F.lit(16.0).alias("within"))
    for c in cells:
        near = near.withColumn(c, F.explode(F.sequence(F.col(c) - reach, F.col(c) + reach)))
    while True:
        filled = places.groupBy(*_cell("place", depth)).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("some"))
        found = near.join(filled.hint("merge"), cells)
        # Squares of straight distances, to one place in the cell and to the cell itself.
        known = F.min(_square([F.col(f"some.{c}") - F.col(f"asking.{c}") for c in AXES])).over(Window.partitionBy("asking.shop_id"))
        edge = 2.0**-depth
        outside = _square([F.greatest(F.col(f"c{c}") * edge - 1 - F.col(f"asking.{c}"), F.col(f"asking.{c}") + 1 - (F.col(f"c{c}") + 1) * edge, F.lit(0.0)) for c in AXES])
        likely = found.withColumn("within", F.least("within", known)).where(outside <= F.col("within") + 1e-12)
        likely = stored(likely.select("asking", *cells, "within", (F.col("n") > (CELL_PLACES if depth < DEEPEST else math.inf)).alias("crowded")), "nearest-cells")
        met = likely.where(~F.col("crowded")).join(places.select("place", *_cell("place", depth)).hint("merge"), cells)
        answers.append(met.groupBy("asking.shop_id").agg(F.min(F.struct(distance_km("asking", "place").alias("km"), F.col("place.shop_id").alias("id"), F.col("place.assigned_employee_id").alias("employee"))).alias("best")))
        near = likely.where("crowded").drop("crowded")
        if near.isEmpty():
            return reduce(DataFrame.unionByName, answers).groupBy("shop_id").agg(F.min("best").alias("best"))
        for c in cells:
            near = near.withColumn(c, F.explode(F.sequence(F.col(c) * (1 << STEP), F.col(c) * (1 << STEP) + (1 << STEP) - 1)))
        depth += STEP


def nearest_shops(asking: DataFrame, places: DataFrame) -> DataFrame:
    """For each located shop of ``asking``, the nearest of ``places``: ``shop_id, best`` (``km, id, employee``).

    Of places equally near, the one with the smallest id counts.
    """
    columns = ("lat", "lon", *AXES, "shop_id", "assigned_employee_id")
    # Of shops at the same place, only the first can be an answer.
    first = _located(places).groupBy("lat", "lon").agg(F.min(F.struct(*columns)).alias("place")).select("place")
    places = stored(first, "attended-places")
    left, answers = stored(_located(asking).select(F.struct(*columns).alias("asking")), "asking-places"), []
    for depth, reach in RINGS:
        found = stored(_search(left, places, depth, reach), "nearest-shops")
        # Whatever lies nearer than the cells reach has been seen.
        sure = 2 * EARTH_KM * math.asin(min(reach * 2.0**-depth / 2, 1.0))
        answers.append(found.where((F.col("best.km") <= sure) | F.lit(depth == RINGS[-1][0])))
        left = left.join(answers[-1].select(F.col("shop_id").alias("done")), F.col("asking.shop_id") == F.col("done"), "left_anti")
    return reduce(DataFrame.unionByName, answers)


def reassign_orphaned_shops(shops: DataFrame, employees: DataFrame) -> DataFrame:
    """Each open shop without a present employee, and who looks after the nearest open shop that has one.

    Shops without a usable location, and all if no shop is attended, get no proposal.
    """
    present = employees.where("left_on is null").select(F.col("employee_id").alias("assigned_employee_id")).distinct()
    opened = shops.where("closed_on is null")
    orphaned = opened.join(present, "assigned_employee_id", "left_anti")
    nearest = nearest_shops(orphaned, opened.join(present, "assigned_employee_id", "left_semi"))
    return orphaned.join(nearest, "shop_id", "left").select(
        "shop_id",
        "shop_name",
        F.col("assigned_employee_id").alias("old_employee_id"),
        F.col("best.id").alias("nearest_shop_id"),
        F.col("best.km").alias("distance_km"),
        F.col("best.employee").alias("new_employee_id"),
    )


# DuckDB SQL stating the same result by comparing all pairs, used in tests on small tables.
REASSIGN_ORPHANED_SHOPS_SQL = """
WITH present AS (SELECT employee_id FROM employees WHERE left_on IS NULL),
opened AS (
    SELECT *, assigned_employee_id IN (SELECT employee_id FROM present) AS attended,
           radians(location.lat) AS lat, radians(location.lon) AS lon,
           coalesce(location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180, false) AS located
    FROM shops WHERE closed_on IS NULL
),
pairs AS (
    SELECT o.shop_id, a.shop_id AS id, a.assigned_employee_id AS employee,
           2 * 6371 * asin(sqrt(least(1, sin((o.lat - a.lat) / 2) ** 2 + cos(o.lat) * cos(a.lat) * sin((o.lon - a.lon) / 2) ** 2))) AS km
    FROM opened o JOIN opened a ON o.located AND a.located AND a.attended AND o.attended IS NOT TRUE
),
best AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY km, id) AS place FROM pairs)
SELECT o.shop_id, o.shop_name, o.assigned_employee_id AS old_employee_id, b.id AS nearest_shop_id, b.km AS distance_km, b.employee AS new_employee_id
FROM opened o LEFT JOIN best b ON b.shop_id = o.shop_id AND b.place = 1 WHERE o.attended IS NOT TRUE
"""
