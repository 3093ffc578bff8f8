"""Row filters: time windows, text terms, partners, adverts and pop-up hits."""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.columns import col_or_name, utc


def time_window(col: Column | str, start: str | _dt.datetime | None = None,
                end: str | _dt.datetime | None = None, closed: str = "neither") -> Column:
    """Predicate for a time window.

    ``closed`` is ``neither`` (``start < t < end``), ``left`` (``start <= t < end``)
    or ``after`` (``t > start``, no upper bound).  Bounds are UTC instants.
    """
    c = col_or_name(col)
    if closed == "after":
        return c > utc(start)
    lower = (c >= utc(start)) if closed == "left" else (c > utc(start))
    if end is None:
        return lower
    return lower & (c < utc(end))


def filter_time(df: DataFrame, col: str, start, end=None, closed: str = "neither", late_days: int | None = None) -> DataFrame:
    """Rows inside a time window.

    With ``late_days``, only logs from the day before the window's start to so
    many days after its end are read, which a table partitioned by ``log_date``
    answers by listing no other dates.  Lines that came even later are missed.
    """
    rows = df.where(time_window(col, start, end, closed))
    if late_days is None:
        return rows
    rows = rows.where(F.col("log_date") >= _utc_date(start) - _dt.timedelta(days=1))
    return rows if end is None or closed == "after" else rows.where(F.col("log_date") <= _utc_date(end) + _dt.timedelta(days=late_days))


def _utc_date(value: str | _dt.datetime) -> _dt.date:
    value = _dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return (value if value.tzinfo is None else value.astimezone(_dt.timezone.utc)).date()


def contains_all(text: Column | str, terms: Sequence[str]) -> Column:
    c = col_or_name(text)
    cond = F.lit(True)
    for t in terms:
        cond = cond & c.contains(t)
    return cond


#: Longer lists of terms are searched for all at once.
FEW_TERMS = 8


def _search_tree(terms: Sequence[str]) -> str:
    """A regular expression that finds any of the sorted terms, branching where they differ.

    Terms that begin with another one are left out, as that one is found first.
    """
    shared = os.path.commonprefix([terms[0], terms[-1]])
    literal = "".join(c if c.isalnum() or ord(c) > 127 else "\\" + c for c in shared)
    if terms[0] == shared:
        return literal
    branches = [_search_tree([t[len(shared):] for t in group]) for _, group in groupby(terms, key=lambda t: t[len(shared)])]
    return literal + (branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})")


def contains_any(text: Column | str, terms: Sequence[str]) -> Column:
    """Literal, case-sensitive test that the text holds at least one term.

    Long lists are compiled into one search tree, so that thousands of terms
    cost one pass over each text.
    """
    c = col_or_name(text)
    if len(terms) > FEW_TERMS:
        return c.rlike(_search_tree(sorted(terms)))
    cond = F.lit(False)
    for t in terms:
        cond = cond | c.contains(t)
    return cond


def filter_terms(df: DataFrame, all_of: Sequence[str] = (), none_of: Sequence[str] = (),
                 col: str = "line") -> DataFrame:
    return df.where(contains_all(col, all_of) & ~contains_any(col, none_of))


def filter_any_term(df: DataFrame, terms: Sequence[str], col: str = "line") -> DataFrame:
    return df.where(contains_any(col, terms))


def filter_partner(df: DataFrame, partners: Sequence[int], negate: bool = False,
                   col: str = "partner") -> DataFrame:
    cond = F.col(col).isin(list(partners))
    return df.where(~cond if negate else cond)


def bids_for_adverts(advert_ids: Column | str, adverts: Sequence[int]) -> Column:
    """True when an advert-id array names any listed advert."""
    return F.arrays_overlap(col_or_name(advert_ids), F.array(*[F.lit(a).cast("bigint") for a in adverts]))


def filter_adverts(df: DataFrame, adverts: Sequence[int], col: str = "advert_ids") -> DataFrame:
    """Keep a row once if it names any listed advert."""
    return df.where(F.coalesce(bids_for_adverts(col, adverts), F.lit(False)))


def popup_by_query(query: Column | str) -> Column:
    """Pop-up marking carried in the query: a piece exactly ``pup=true``."""
    return F.array_contains(F.split(col_or_name(query), "&"), "pup=true")


def popup_impressions(hits: DataFrame, by: str = "query") -> DataFrame:
    """Pop-up impressions: path ``/impr`` and either ``pup=true`` in the query
    (``by='query'``) or ``/pup`` in the referrer (``by='referrer'``).
    Nulls never qualify."""
    is_impr = F.coalesce(F.col("path") == "/impr", F.lit(False))
    if by == "query":
        mark = F.coalesce(popup_by_query("query"), F.lit(False))
    else:
        mark = F.coalesce(F.col("ref").contains("/pup"), F.lit(False))
    return hits.where(is_impr & mark)
