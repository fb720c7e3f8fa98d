"""The report family on hand-made edge-case rows, in both profiles."""

import math

import pytest

from fieldsales import DASHBOARD, REPORT
from fieldsales.operators import classify, current, monthly
from fieldsales.sources.load import load_order_lines

from tests import golden


@pytest.fixture(scope="module")
def lines(spark):
    return current.current_order_lines(load_order_lines(golden.edge_export(spark)).lines).cache()


def _by_key(df, n_key):
    return {tuple(r[:n_key]): tuple(r[n_key:]) for r in df.collect()}


@pytest.mark.parametrize("profile,expected", [(REPORT, golden.REPORT_ROWS), (DASHBOARD, golden.DASHBOARD_ROWS)])
def test_monthly_report(lines, profile, expected):
    assert _by_key(monthly.monthly_report(lines, profile), 2) == expected


@pytest.mark.parametrize("profile,expected", [(REPORT, golden.REPORT_KPIS), (DASHBOARD, golden.DASHBOARD_KPIS)])
def test_kpis(lines, profile, expected):
    got = {k[0]: v for k, v in _by_key(monthly.kpis(lines, profile), 1).items()}
    assert set(got) == set(expected)
    for name, want in expected.items():
        have = got[name]
        for h, w in zip(have, want):
            if w is None:
                assert h is None
            elif isinstance(w, float):
                assert math.isclose(h, w, rel_tol=1e-12)
            else:
                assert h == w


def test_breakdowns(lines):
    assert _by_key(monthly.new_shop_breakdown(lines), 3) == {k: (v,) for k, v in golden.NEW_BREAKDOWN.items()}
    assert _by_key(monthly.repeat_shop_breakdown(lines, REPORT), 3) == {
        k: (v,) for k, v in golden.REPEAT_BREAKDOWN.items()
    }
    assert _by_key(monthly.repeat_shop_breakdown(lines, DASHBOARD), 3) == {
        k: (v,) for k, v in golden.REPEAT_BREAKDOWN_DASHBOARD.items()
    }


def test_line_classes(lines):
    classes = {r.line_id: r.line_class for r in classify.lines_with_first_order(lines).collect()}
    assert classes == {
        1: "new", 2: "new", 3: "neither", 4: "repeat", 5: "repeat", 6: "repeat", 7: "repeat", 8: "repeat",
        9: "new", 11: "neither", 12: "neither", 13: "new", 14: "repeat", 15: "new", 18: "neither",
    }


@pytest.mark.parametrize("profile, other", [(REPORT, DASHBOARD), (DASHBOARD, REPORT)])
def test_stored_shop_months_give_the_same_reports(lines, profile, other):
    months, compared = monthly.shop_months_and_report(lines, profile, other)
    for operator in (monthly.monthly_report, monthly.new_shop_breakdown, monthly.repeat_shop_breakdown):
        assert sorted(operator(lines, profile, months).collect()) == sorted(operator(lines, profile).collect())
    assert sorted(compared.collect()) == sorted(monthly.monthly_report(lines, other).drop("repeated_order_value").collect())


def test_no_lines_give_no_shop_months(lines):
    assert all(table.isEmpty() for table in monthly.shop_months_and_report(lines.limit(0), REPORT, DASHBOARD))
