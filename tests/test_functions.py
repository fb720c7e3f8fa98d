"""Scalar functions and the CSV reader."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldsales.columns import MISSING_TOKENS
from fieldsales.functions import format_amount, parse_amount, parse_order_date
from fieldsales.sources import load_order_lines, read_export_csv


@pytest.mark.parametrize(
    "text,expected",
    [
        ("05-01-2024", dt.date(2024, 1, 5)),
        ("5-1-2024", dt.date(2024, 1, 5)),
        ("3-2-2024", dt.date(2024, 2, 3)),
        ("29-02-2024", dt.date(2024, 2, 29)),
        ("31-02-2024", None),
        ("2024-03-01", None),
        ("05/01/2024", None),
        ("05-01-24", None),
        ("05-01-2024 10:00", None),
        ("05-01-2024\n", None),
        ("", None),
        ("01-01-0224", None),
        ("01-01-3024", None),
        ("00-00-0000", None),
        ("22-09-1677", dt.date(1677, 9, 22)),
        ("21-09-1677", None),
        ("11-04-2262", dt.date(2262, 4, 11)),
        ("12-04-2262", None),
        (None, None),
    ],
)
def test_parse_order_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_order_date("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1234.50", Decimal("1234.50")),
        ("-80.00", Decimal("-80.00")),
        ("1200", Decimal("1200.00")),
        ("1.005", Decimal("1.01")),
        ("-2.675", Decimal("-2.68")),
        ("0", Decimal("0.00")),
        ("12,345.00", None),
        ("Rs 450", None),
        ("12O.00", None),
        ("approx 300", None),
        (" 12.00", None),
        ("12.00\n", None),
        (".5", None),
        ("NA", None),
    ],
)
def test_parse_amount(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_amount("t")).first()[0] == expected


@pytest.mark.parametrize(
    "figure,plain,grouped",
    [
        (1234567.891, "1234567.89", "1,234,567.89"),
        (0.125, "0.12", "0.12"),
        (0.375, "0.38", "0.38"),
        (1.005, "1.00", "1.00"),
        (2.675, "2.67", "2.67"),
        (-0.001, "-0.00", "-0.00"),
        (None, None, None),
    ],
)
def test_format_amount(spark, figure, plain, grouped):
    df = spark.createDataFrame([(figure,)], "x double")
    row = df.select(format_amount("x"), format_amount("x", grouping=True)).first()
    assert (row[0], row[1]) == (plain, grouped)
    if figure is not None:
        assert plain == f"{figure:.2f}" and grouped == f"{figure:,.2f}"


def test_missing_tokens_become_null(spark):
    rows = [(i, "f.csv", i, tok, tok, tok, tok, tok, dt.datetime(2024, 1, 1)) for i, tok in enumerate(MISSING_TOKENS)]
    raw = spark.createDataFrame(
        rows,
        "line_id bigint, source_file string, row_no int, employee_name string, shop_name string, "
        "order_date string, order_value string, order_ref string, loaded_at timestamp_ntz",
    )
    loaded = load_order_lines(raw)
    got = loaded.lines.collect()
    assert len(got) == len(MISSING_TOKENS) and loaded.quarantine.isEmpty()
    assert all(r.employee is None and r.shop is None and r.order_value is None and r.order_ref is None for r in got)


def test_names_kept_byte_for_byte(spark):
    # made-up names with accents, spaces and quotes
    names = ["Tavish Orlenko ", "  Café  Noir", "Café Noir", 'Star "Annapurna", No. 4', "-"]
    rows = [(i, "f.csv", i, n, n, "01-01-2024", "1", None, dt.datetime(2024, 1, 1)) for i, n in enumerate(names)]
    raw = spark.createDataFrame(
        rows,
        "line_id bigint, source_file string, row_no int, employee_name string, shop_name string, "
        "order_date string, order_value string, order_ref string, loaded_at timestamp_ntz",
    )
    got = sorted(load_order_lines(raw).lines.select("line_id", "employee", "shop").collect())
    assert [r.employee for r in got] == names and [r.shop for r in got] == names


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_reader(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "export")
    os.makedirs(folder)
    # made-up export rows
    _write(
        os.path.join(folder, "orders_a.csv"),
        'Employee Name,Shop Name,Order Date,Order Value\nAsha,"x ""y"", z",05-01-2024,100.00\n'
        'Asha,Beta,3-2-2024,"1,200"\nBen,NA,06-01-2024,\n',
    )
    _write(os.path.join(folder, "orders_b.csv"), "Employee Name,Shop Name,Order Date,Order Value\nCy,Gamma,01-02-2024,7.50\n")
    raw = read_export_csv(spark, folder)
    rows = sorted(raw.collect(), key=lambda r: (r.source_file, r.row_no))
    assert [(r.source_file, r.row_no) for r in rows] == [
        ("orders_a.csv", 1), ("orders_a.csv", 2), ("orders_a.csv", 3), ("orders_b.csv", 1)
    ]
    assert rows[0].shop_name == 'x "y", z'
    assert rows[3].employee_name == "Cy" and rows[3].order_value == "7.50"
    assert len({r.line_id for r in rows}) == 4
    loaded = load_order_lines(raw)
    assert loaded.quarantine.count() == 1
    assert loaded.quarantine.first().order_value == "1,200"
    assert loaded.lines.count() == 3


def test_csv_reader_reordered_and_extra_columns(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "reordered")
    os.makedirs(folder)
    # made-up export rows with the columns in another order and one extra column
    _write(os.path.join(folder, "orders.csv"), "Order Value,Note,Order Date,Shop Name,Employee Name\n7.50,hi,01-02-2024,Gamma,Cy\n")
    row = read_export_csv(spark, folder).first()
    assert (row.employee_name, row.shop_name, row.order_date, row.order_value) == ("Cy", "Gamma", "01-02-2024", "7.50")


def test_csv_reader_header_only_and_missing_column(spark, tmp_dir):
    empty = os.path.join(tmp_dir, "empty")
    os.makedirs(empty)
    _write(os.path.join(empty, "orders.csv"), "Employee Name,Shop Name,Order Date,Order Value\n")
    assert read_export_csv(spark, empty).count() == 0
    broken = os.path.join(tmp_dir, "broken")
    os.makedirs(broken)
    _write(os.path.join(broken, "orders.csv"), "Employee Name,Order Date,Order Value\nAsha,05-01-2024,1\n")
    with pytest.raises(ValueError, match="Shop Name|shop_name"):
        read_export_csv(spark, broken)


def test_load_requires_columns(spark):
    raw = spark.createDataFrame([(1, "a")], "line_id bigint, source_file string")
    with pytest.raises(ValueError, match="lacks required column"):
        load_order_lines(raw)
