"""Estimates within their stated error, reproducible samples, and brute-force checks."""

import math
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from fieldsales import jobs
from fieldsales.functions.text import normalise_name
from fieldsales.operators import approx, graph


def test_approx_monthly_active_shops_error(spark, small_tables):
    est = {(r.employee, r.year_month): r.est_shops for r in jobs.approx_monthly_active_shops(spark, small_tables).collect()}
    exact = {(r.employee, r.year_month): r.total_shops for r in jobs.monthly_active_shops(spark, small_tables).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.1 * n


def test_approx_quantiles_rank_error(spark, small_tables):
    lines = jobs.current_lines(spark, small_tables).where("employee IS NOT NULL AND order_value IS NOT NULL")
    values = defaultdict(list)
    for r in lines.select("employee", "order_value").collect():
        values[r.employee].append(r.order_value)
    for r in jobs.approx_order_value_quantiles(spark, small_tables).collect():
        vs = values[r.employee]
        n = len(vs)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in vs
            assert sum(v < q for v in vs) <= (p + 0.01) * n
            assert sum(v <= q for v in vs) >= (p - 0.01) * n


def test_approx_top_shops_bounds(spark, small_tables):
    lines = jobs.current_lines(spark, small_tables).where("shop IS NOT NULL")
    counts = Counter(r.shop for r in lines.select("shop").collect())
    n = sum(counts.values())
    got = {r.shop: r.est_lines for r in jobs.approx_top_shops(spark, small_tables).collect()}
    for shop, c in counts.items():
        if c >= 0.001 * n:
            assert shop in got
        if c < 0.0005 * n:
            assert shop not in got
    for shop, e in got.items():
        assert abs(e - counts[shop]) <= 0.0005 * n


def test_audit_sample_reproducible_and_sized(spark, small_tables):
    lines = jobs.current_lines(spark, small_tables)
    a = approx.audit_sample_lines(lines, k=5, seed=11)
    b = approx.audit_sample_lines(lines.repartition(3), k=5, seed=11)
    c = approx.audit_sample_lines(lines, k=5, seed=12)
    ids = lambda df: sorted(r.line_id for r in df.select("line_id").collect())
    assert ids(a) == ids(b)
    assert ids(a) != ids(c)
    sizes = {r.employee: r["count"] for r in a.groupBy("employee").count().collect()}
    totals = {r.employee: r["count"] for r in lines.where("employee IS NOT NULL").groupBy("employee").count().collect()}
    assert sizes == {e: min(5, n) for e, n in totals.items()}


def test_components_match_union_find(spark, small_tables):
    lines = jobs.current_lines(spark, small_tables)
    edges = {(r.employee, r.shop) for r in lines.where("employee IS NOT NULL AND shop IS NOT NULL").select("employee", "shop").collect()}
    employees = {r.employee for r in lines.where("employee IS NOT NULL").select("employee").distinct().collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, s in edges:
        parent[find(("e", e))] = find(("s", s))
    members = defaultdict(list)
    for e in employees:
        members[find(("e", e))].append(e)
    shops = Counter(find(("s", s)) for s in {s for _, s in edges})
    got = {r.employee: r for r in graph.employee_shop_components(lines).collect()}
    assert set(got) == employees
    for e in employees:
        root = find(("e", e))
        r = got[e]
        assert r.component_id == min(members[root], key=lambda x: [ord(ch) for ch in x])
        assert r.component_employees == len(members[root])
        assert r.component_shops == shops.get(root, 0)


def test_normalise_name():
    # made-up names: decomposed accent, spacing and case variants meet
    decomposed = unicodedata.normalize("NFD", "  Café   Noir ")
    assert normalise_name(decomposed) == normalise_name("CAFÉ NOIR") == "café noir"
    assert normalise_name("Straße") == "strasse"


def test_repeat_model_beats_chance_on_held_out_pairs(spark, small_tables):
    from fieldsales.operators import models

    result = models.repeat_purchase_model(jobs.current_lines(spark, small_tables))
    assert result.test_auc is not None and result.test_auc >= 0.6
    scores = result.scores.agg(F.min("repeat_score"), F.max("repeat_score"), F.count("*")).first()
    assert 0.0 <= scores[0] <= scores[1] <= 1.0
    assert scores[2] == jobs.first_order_dates(spark, small_tables).where("first_order_date IS NOT NULL").count()


def test_forecast_covers_three_months_per_employee(spark, small_tables):
    fc = jobs.monthly_sales_forecast(spark, small_tables)
    per = {r.employee: r["count"] for r in fc.groupBy("employee").count().collect()}
    assert set(per.values()) == {3}
    assert fc.where("forecast_sales < 0 OR forecast_new_value < 0").isEmpty()
    assert math.isfinite(float(fc.agg(F.sum("forecast_sales")).first()[0]))


def test_quantiles_of_large_values_are_values(spark):
    big = [Decimal("9007199254740993.11"), Decimal("-9007199254740993.13")]
    rows = spark.createDataFrame([("Ada", v) for v in big], "employee string, order_value decimal(18,2)")
    found = approx.approx_order_value_quantiles(rows).first()
    assert found["p50"] in big and found["p99"] == big[0]
