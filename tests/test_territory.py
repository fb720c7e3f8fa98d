"""Nearest shops against a comparison of all pairs.  All places here are made up."""

import datetime as dt
import math
import random
import re

import pytest

from fieldsales.operators import territory

SHOPS = "shop_id bigint, shop_name string, assigned_employee_id bigint, closed_on date, location struct<lat: double, lon: double>"
EMPLOYEES = "employee_id bigint, left_on date"
GONE = dt.date(2024, 1, 1)


def km(a, b):
    (la, lo), (lb, ln) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - ln) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def reassigned(spark, shops):
    employees = spark.createDataFrame([(1, None), (2, None), (3, GONE)], EMPLOYEES)
    rows = [(i, f"shop {i}", who, closed, place) for i, (who, closed, place) in enumerate(shops)]
    return {r["shop_id"]: r for r in territory.reassign_orphaned_shops(spark.createDataFrame(rows, SHOPS), employees).collect()}


@pytest.mark.parametrize("cell_places", [64, 3])
def test_matches_all_pairs(spark, monkeypatch, cell_places):
    monkeypatch.setattr(territory, "CELL_PLACES", cell_places)
    rng = random.Random(6)
    city = [(rng.choice([1, 2]), None, (48 + rng.gauss(0, 0.02), 11 + rng.gauss(0, 0.02))) for _ in range(400)]
    around = [(rng.choice([3, None, 99]), None, (48 + rng.gauss(0, 0.3), 11 + rng.gauss(0, 0.3))) for _ in range(60)]
    edges = [(w, None, (rng.choice([-90.0, 89.9, 90.0, 0.0]), rng.choice([-180.0, -179.99, 179.9, 180.0, 5.0]))) for w in (1, 3) for _ in range(20)]
    far = [(rng.choice([1, 3]), None, (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))) for _ in range(60)]
    shops = city + around + edges + far + [city[5]] * 3
    found = reassigned(spark, shops)
    assert set(found) == {i for i, (who, _, _) in enumerate(shops) if who not in (1, 2)}
    for i, row in found.items():
        distance = min(km(shops[i][2], place) for who, _, place in shops if who in (1, 2))
        assert abs(row["distance_km"] - distance) < 1e-6 and abs(km(shops[i][2], shops[row["nearest_shop_id"]][2]) - distance) < 1e-6
        assert row["new_employee_id"] == shops[row["nearest_shop_id"]][0]


def test_only_open_attended_located_shops_take_over(spark):
    here = (10.0, 10.0)
    shops = [(3, None, here), (1, GONE, here), (1, None, (99.0, 10.0)), (1, None, None), (2, None, (10.0, 12.0)), (2, None, (10.0, 12.0)), (None, None, (None, 5.0)), (3, GONE, here)]
    found = {i: (r["old_employee_id"], r["nearest_shop_id"], r["new_employee_id"]) for i, r in reassigned(spark, shops).items()}
    assert found == {0: (3, 4, 2), 6: (None, None, None)}
    assert {i: r["distance_km"] for i, r in reassigned(spark, shops[:1]).items()} == {0: None}
    assert reassigned(spark, []) == {}


def test_places_repeated_for_cells_are_never_broadcast(spark, monkeypatch):
    plans, stored = {}, territory.stored

    def noted(df, name):
        plans.setdefault(name, []).append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(territory, "stored", noted)
    assert reassigned(spark, [(1, None, (10.0, 10.0)), (3, None, (10.0, 10.1))])[1]["nearest_shop_id"] == 0
    for name in ("nearest-cells", "nearest-shops"):
        assert plans[name] and not re.search("BroadcastHashJoin .* Inner,", "\n".join(plans[name]))
