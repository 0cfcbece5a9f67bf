"""Small raw-extract tables built inside tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfwise.tables import RAW_SALES_SCHEMA, RAW_STOCK_SCHEMA

LANDED = dt.datetime(2021, 1, 26, 6, 0, 0)


def week_label(start: dt.date) -> str:
    end = start + dt.timedelta(days=6)
    return f"Semana {start.isocalendar()[1]:02d} {start:%d-%m-%Y} al {end:%d-%m-%Y}"


def sales(spark, rows, country="GT", period="2021-W03", file_name="s1.zip", landed=LANDED,
          label=None):
    """rows: (chain, store_name, barcode, units, amount)."""
    label = label or week_label(dt.date(2021, 1, 18))
    data = [(country, period, file_name, landed, label, chain, f"SUB-{chain}", None, store,
             barcode, units, amount) for chain, store, barcode, units, amount in rows]
    return spark.createDataFrame(data, RAW_SALES_SCHEMA)


def stock(spark, rows, country="GT", file_name=None, landed=LANDED):
    """rows: (chain, stock_date dd-mm-yyyy, store_name, barcode, store, dc, transit, total)."""
    data = []
    for chain, day, store, barcode, su, dc, tr, tt in rows:
        d = dt.datetime.strptime(day, "%d-%m-%Y").date()
        data.append((country, d.isoformat(), file_name or f"k{d:%Y%m%d}.zip", landed, day, barcode,
                     None, chain, f"SUB-{chain}", store, su, dc, tr, tt))
    return spark.createDataFrame(data, RAW_STOCK_SCHEMA)
