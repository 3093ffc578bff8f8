"""Column expressions for times, ids, money, query strings and user agents.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation and work with ANSI
mode on (every parse uses a ``try_`` form and arrays are read with ``get``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,7)"

# Characters of a request id: impression id (18), auction index (2), then "T" and the partner.
IMPRESSION_ID_LENGTH = 18
AUCTION_ID_LENGTH = 20


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: Column | str, pattern: str) -> Column:
    """Parse a wall-clock text in UTC, independent of the session time zone.

    An offset is appended so that the instant never depends on
    ``spark.sql.session.timeZone``; invalid texts (hour 24, junk) give null.
    """
    return F.call_function("try_to_timestamp",
                           F.concat(col_or_name(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def log_time(text: Column | str) -> Column:
    """Log-line time ``yyyy-MM-dd HH:mm:ss,SSS`` in UTC."""
    return parse_utc_time(text, "yyyy-MM-dd HH:mm:ss,SSS")


def epoch_ms_time(text: Column | str) -> Column:
    """Epoch milliseconds (as text or number) to a timestamp; non-integers and times outside years 1 to 9999 give null."""
    millis = col_or_name(text).try_cast("bigint")
    return F.timestamp_millis(F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis))


def utc(value: str | _dt.datetime) -> Column:
    """A literal instant from ``'YYYY-MM-DD HH:MM:SS'`` or a datetime, read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)


def iso_millis_text(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC whatever the session zone."""
    millis = F.unix_millis(col_or_name(ts))
    of_day = F.pmod(millis, F.lit(86_400_000))
    day = F.date_from_unix_date(((millis - of_day) / 86_400_000).cast("int"))
    clock = F.format_string("T%02d:%02d:%02d.%03dZ", (of_day / 3_600_000).cast("int"), (of_day / 60_000).cast("int") % 60,
                            (of_day / 1000).cast("int") % 60, of_day % 1000)
    return F.when(millis.isNotNull(), F.concat(day.cast("string"), clock))


def money(text: Column | str) -> Column:
    """Text or JSON-number text to ``decimal(18,7)``; anything else gives null."""
    return col_or_name(text).try_cast(MONEY)


def strict_bool(text: Column | str) -> Column:
    """Only the texts ``true`` and ``false`` are booleans (``yes``/``1`` are not)."""
    c = col_or_name(text)
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def null_text(text: Column | str) -> Column:
    """The literal text ``null`` becomes SQL null; everything else is kept."""
    c = col_or_name(text)
    return F.when(c == "null", F.lit(None).cast("string")).otherwise(c)


def impression_key(request_id: Column | str) -> Column:
    """First 18 characters of a request id: the impression id."""
    return F.substring(col_or_name(request_id), 1, IMPRESSION_ID_LENGTH)


def auction_key(request_id: Column | str) -> Column:
    """First 20 characters of a request id: the auction id."""
    return F.substring(col_or_name(request_id), 1, AUCTION_ID_LENGTH)


def auction_time(auction_id: Column | str) -> Column:
    """Epoch milliseconds held in characters 6-18 of an auction id.

    Only ids that start with 20 digits carry the time; others give null.
    """
    c = col_or_name(auction_id)
    return F.when(c.rlike("^[0-9]{20}"),
                  F.timestamp_millis(F.substring(c, 6, 13).try_cast("bigint")))


def log_date_of_file(source_file: Column | str) -> Column:
    """The ``yyyy-mm-dd`` log day written between the first and second ``--`` of a file name."""
    d = F.regexp_extract(col_or_name(source_file), r"--([0-9]{4}-[0-9]{2}-[0-9]{2})--", 1)
    return F.when(d != "", d).try_cast("date")


def family_of_file(source_file: Column | str) -> Column:
    """Log family: text before the last ``-`` followed by letters, two digits and ``--``."""
    return F.regexp_extract(col_or_name(source_file), r"^(.*)-[A-Za-z]+[0-9]{2}--", 1)


def ratio(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` rounded half-up to 2 places, 0 when ``whole`` is 0.

    Exact for non-negative counts: ``floor((200 * part + whole) / (2 * whole))``
    hundredths, with the floor taken in integer arithmetic.
    """
    p = col_or_name(part).cast("bigint")
    w = col_or_name(whole).cast("bigint")
    a = p * F.lit(200) + w
    b = w * F.lit(2)
    hundredths = (a - a % b) / b
    return F.when(w > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half-up to 2 places, 0 when ``whole`` is 0."""
    return ratio(col_or_name(part).cast("bigint") * F.lit(100), whole)


# ---------------------------------------------------------------- query strings

def query_pieces(query: Column | str) -> Column:
    """The non-empty ``&``-separated pieces of a query string."""
    return F.filter(F.split(col_or_name(query), "&"), lambda p: p != "")


def piece_name(piece: Column) -> Column:
    return F.substring_index(piece, "=", 1)


def piece_value(piece: Column) -> Column:
    """Text after the first ``=``; null when the piece has no ``=``."""
    return F.when(F.instr(piece, "=") > 0, F.regexp_extract(piece, r"(?s)^[^=]*=(.*)$", 1))


def first_piece(query: Column | str, name: str) -> Column:
    """First query piece whose name is exactly ``name`` (null when there is none)."""
    return F.get(F.filter(query_pieces(query), lambda p: piece_name(p) == F.lit(name)), 0)


def unique_param(query: Column | str, name: str) -> Column:
    """Value of a query parameter that occurs exactly once with a non-empty value.

    A repeated name and an empty value both count as absent.
    """
    hits = F.filter(query_pieces(query), lambda p: piece_name(p) == F.lit(name))
    value = piece_value(F.get(hits, 0))
    return F.when((F.size(hits) == 1) & (value != ""), value)


def ws_state(query: Column | str) -> Column:
    """State of the site parameter ``ws``: ``absent``, ``empty`` or ``set``.

    The first piece named exactly ``ws`` decides; ``ws`` and ``ws=`` are empty.
    """
    piece = first_piece(query, "ws")
    value = piece_value(piece)
    return (F.when(piece.isNull(), F.lit("absent"))
            .when(value.isNull() | (value == ""), F.lit("empty"))
            .otherwise(F.lit("set")))


def ws_value(query: Column | str) -> Column:
    """Raw (still encoded) value of the first ``ws`` piece."""
    return piece_value(first_piece(query, "ws"))


def url_decoded(text: Column | str) -> Column:
    """URL-decode with ``+`` as a space; an invalid ``%`` escape gives null."""
    return F.call_function("try_url_decode", col_or_name(text))


# ------------------------------------------------------------------ user agents

# Device classes by user-agent token; the first token found wins.
DEVICE_TOKENS = [
    ("iPad;", "iPad"),
    ("iPhone;", "iPhone"),
    ("Macintosh;", "Macintosh"),
    ("Linux;", "Android"),
    ("BB10;", "BB10"),
    ("X11;", "X11"),
    ("PlayStation", "PlayStation"),
    ("Windows NT", "Windows"),
]
OTHER_DEVICE = "other user agents"
NO_USER_AGENT = "no user agent"


def device_class(ua: Column | str) -> Column:
    c = col_or_name(ua)
    expr = F.when(c.isNull(), F.lit(NO_USER_AGENT))
    for token, label in DEVICE_TOKENS:
        expr = expr.when(c.contains(token), F.lit(label))
    return expr.otherwise(F.lit(OTHER_DEVICE))
