"""The per-chain stock look-back, worked by hand for the week 18-24 January 2021."""

import datetime as dt

from shelfwise.operators import clean, stock

from . import builders


def _inputs(spark):
    # Made-up chains A-G covering each look-back rule.
    sales = builders.sales(spark, [
        ("A", "S1", "1", "1", "1"), ("B", "S1", "1", "1", "1"), ("C", "S1", "1", "1", "1"),
        ("D", "S1", "1", "1", "1"), ("G", "S1", "No Definido", "1", "1")])
    stk = builders.stock(spark, [
        ("A", "23-01-2021", "S1", "1", "1", "0", "0", "1"),
        ("A", "24-01-2021", "S1", "1", "2", "0", "0", "2"),
        ("B", "20-01-2021", "S1", "1", "3", "0", "0", "3"),
        ("B", "22-01-2021", "S1", "1", "4", "0", "0", "4"),
        ("C", "18-01-2021", "S1", "1", "5", "0", "0", "5"),
        ("D", "17-01-2021", "S1", "1", "6", "0", "0", "6"),
        ("E", "24-01-2021", "S1", "1", "7", "0", "0", "7"),
        ("F", "23-01-2021", "S1", "1", "8", "0", "0", "8"),
        ("G", "24-01-2021", "S1", "1", "9", "0", "0", "9"),
        ("G", "23-01-2021", "S1", "2", "10", "0", "0", "10"),
    ])
    return clean.clean_sales(sales), clean.clean_stock(stk)


def test_chosen_snapshot_per_chain(spark):
    sales, stk = _inputs(spark)
    got = {(r.chain, r.stock_date, r.barcode)
           for r in stock.stock_as_of(sales, stk).collect()}
    d = lambda day: dt.date(2021, 1, day)
    assert got == {("A", d(24), "1"), ("B", d(22), "1"), ("C", d(18), "1"), ("E", d(24), "1"),
                   ("G", d(24), "1")}


def test_lookback_summary(spark):
    sales, stk = _inputs(spark)
    rows = {r.chain: (r.has_sales, r.days_back, r.lines)
            for r in stock.stock_lookback_summary(sales, stk).collect()}
    assert rows == {"A": (True, 0, 1), "B": (True, 2, 1), "C": (True, 6, 1),
                    "D": (True, None, 0), "E": (False, 0, 1), "G": (True, 0, 1)}


def test_merge_sums_each_side_before_pairing(spark):
    # Two sales rows (2 and 3) and one stock row (10) of one key give one row.
    sales = clean.clean_sales(builders.sales(spark, [("A", "S1", "1", "2", "1"),
                                                     ("A", "S1", "1", "3", "1")]))
    stk = clean.clean_stock(builders.stock(spark, [("A", "24-01-2021", "S1", "1", "10", "0", "0", "10")]))
    rows = stock.merge_sales_stock(sales, stock.stock_as_of(sales, stk)).collect()
    assert len(rows) == 1 and rows[0].sales_units == 5 and rows[0].store_units == 10


def test_lookback_must_stay_inside_the_week(spark):
    sales, stk = _inputs(spark)
    import pytest
    with pytest.raises(ValueError):
        stock.snapshot_decisions(sales, stk, lookback_days=7)
