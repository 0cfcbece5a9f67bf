"""Week and date arithmetic of the retail calendar.

Weeks are ISO weeks, Monday to Sunday.  A sales week is known by its label,
``'Semana 03 15-01-2024 al 21-01-2024'``, whose third and last tokens are its
Monday and Sunday.  Warehouse time IDs are ``yyyymmdd`` longs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import _col, parse_dmy_date


def label_week_start(label) -> Column:
    """The week's first day: the label's third space-separated token."""
    return parse_dmy_date(F.split_part(_col(label), F.lit(" "), F.lit(3)))


def label_week_end(label) -> Column:
    """The week's last day: the label's last space-separated token."""
    return parse_dmy_date(F.split_part(_col(label), F.lit(" "), F.lit(-1)))


def week_bounds(label) -> tuple[Column, Column]:
    """The week's first and last day from its label (third and last tokens)."""
    return label_week_start(label), label_week_end(label)


def iso_year(d) -> Column:
    """ISO week-based year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d) -> Column:
    """ISO week number of a date."""
    return F.weekofyear(_col(d)).cast("int")


def iso_week_label(year, week) -> Column:
    """``2021-W03``: the key that selects a sales week."""
    return F.format_string("%d-W%02d", _col(year), _col(week))


def week_label_of(d) -> Column:
    """The ISO label of the week containing date ``d``."""
    return iso_week_label(iso_year(d), iso_week(d))


def business_year(week_end) -> Column:
    """ISO year of the reporting week, which is the vendor's week plus one."""
    return iso_year(F.date_add(_col(week_end), 7))


def business_week(week_end) -> Column:
    """ISO week of the reporting week, which is the vendor's week plus one."""
    return iso_week(F.date_add(_col(week_end), 7))


def trailing_weeks(as_of, lags=(3, 2)) -> list[Column]:
    """ISO labels of the weeks ``lag`` weeks before ``as_of``: the default
    load window.  Years roll over (2021-01-11 gives 2020-W52, 2020-W53)."""
    return [week_label_of(F.date_sub(_col(as_of), 7 * lag)) for lag in lags]


def format_date(d, style: str = "iso") -> Column:
    """A date as ``yyyy-MM-dd`` (``iso``) or ``dd-MM-yyyy`` (``dmy``)."""
    pattern = {"iso": "yyyy-MM-dd", "dmy": "dd-MM-yyyy"}[style]
    return F.date_format(_col(d), pattern)


def date_to_time_id(d) -> Column:
    """A date as a ``yyyymmdd`` long."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def time_id_to_date(t) -> Column:
    """A ``yyyymmdd`` long as a date (null when it is no valid date)."""
    return F.try_to_date(_col(t).cast("string"), "yyyyMMdd")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def period_last_day(kind: str, period) -> Column:
    """Last day an extract period covers.

    Sales periods are ISO weeks ``YYYY-Www``: their Sunday.  Stock periods
    are dates ``yyyy-mm-dd``: the date itself.
    """
    period = _col(period)
    if kind == "stock":
        return F.try_to_date(period, "yyyy-MM-dd")
    year = F.split_part(period, F.lit("-W"), F.lit(1)).try_cast("int")
    week = F.split_part(period, F.lit("-W"), F.lit(2)).try_cast("int")
    # ISO week 1 holds January 4th; its Monday is Jan 4 minus (weekday - 1).
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday1 = F.date_sub(jan4, F.weekday(jan4))
    return F.date_add(monday1, week * 7 - 1)
