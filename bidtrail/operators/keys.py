"""Re-keying and per-row labels: auction keys, query-parameter state, session keys, bid types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.columns import (auction_key, auction_time, first_piece, impression_key, piece_value,
                                        url_decoded)


def with_auction_keys(df: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Add the impression (18), auction (20) keys of a request id and the time held in the auction id."""
    c = F.col(id_col)
    return df.withColumns({"impression_id": impression_key(c), "auction_id": auction_key(c),
                           "auction_time": auction_time(auction_key(c))})


def param_state(query: Column | str, name: str) -> Column:
    """``absent``, ``empty`` or ``set`` for the first query piece named exactly ``name``."""
    piece = first_piece(query, name)
    value = piece_value(piece)
    return (F.when(piece.isNull(), F.lit("absent"))
            .when(value.isNull() | (value == ""), F.lit("empty")).otherwise(F.lit("set")))


def with_param_state(hits: DataFrame, name: str, query_col: str = "query") -> DataFrame:
    """Add ``<name>_state`` and the decoded ``<name>_value`` (kept raw when an escape is invalid)."""
    raw = piece_value(first_piece(query_col, name))
    return hits.withColumns({f"{name}_state": param_state(query_col, name),
                             f"{name}_value": F.coalesce(url_decoded(raw), raw)})


def session_key(data_iid: Column | str = "data_iid", query: Column | str = "query") -> Column:
    """A hit's session: ``data.iid``, else the value of the query's second ``&`` piece."""
    d = F.col(data_iid) if isinstance(data_iid, str) else data_iid
    q = F.col(query) if isinstance(query, str) else query
    return F.coalesce(d, piece_value(F.get(F.split(q, "&"), 1)))


def with_session_key(hits: DataFrame) -> DataFrame:
    return hits.withColumn("session_key", session_key())


def bid_type(line: Column | str, deal_id: str) -> Column:
    """``NB`` for an HTTP-status (no-bid) response, ``PD`` when it names the deal, else ``OA``."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.when(c.contains("http-status"), F.lit("NB"))
            .when(c.contains(deal_id), F.lit("PD")).otherwise(F.lit("OA")))


def classify_bids(responses: DataFrame, deal_id: str, line_col: str = "line") -> DataFrame:
    return responses.withColumn("bid_type", bid_type(line_col, deal_id))
