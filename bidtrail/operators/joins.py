"""Joins by id: semi, anti, mentions anywhere in a text, and campaign assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_ids(ids: DataFrame, col: str = "id") -> DataFrame:
    """Trim white space of any kind, drop empty ids and keep each id once."""
    return (ids.select(F.btrim(F.col(col), F.lit(" \t\n\x0b\f\r")).alias("id"))
            .where(F.col("id") != "").distinct())


def listed_ids(id_lists: DataFrame, name: str) -> DataFrame:
    """Distinct cleaned ids of one exported list."""
    return clean_ids(id_lists.where(F.col("list_name") == name))


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Rows whose ``key`` equals a listed id exactly; repeats of the row are kept."""
    return df.join(ids.select(F.col(id_col).alias(key)).distinct(), on=key, how="left_semi")


def anti_join_ids(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows with no match in ``other``, duplicates kept (RDD ``subtract`` semantics)."""
    other_key = other_key or key
    return df.join(other.select(F.col(other_key).alias(key)), on=key, how="left_anti")


def intersect_ids(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct ids present in both one-column tables."""
    return a.intersect(b)


def _char_class(chars: list[str]) -> str:
    """A Java regex character class that matches exactly the given characters."""
    body = "".join(c if c.isalnum() else "\\" + c for c in chars)
    return "[" + body + "]+"


def _windows(run, n: int):
    """All substrings of length ``n`` of ``run`` (empty when it is shorter)."""
    def window_at(i):
        return F.substring(run, i, F.lit(n))
    return (F.when(F.length(run) >= n, F.transform(F.sequence(F.lit(1), F.length(run) - n + 1), window_at))
            .otherwise(F.array().cast("array<string>")))


#: Ids are looked up in texts by pieces of so many characters, shorter ids by all of theirs.
PIECE_LENGTH = 8


def _key_pieces(ids: DataFrame) -> DataFrame:
    """``(id, piece)``: of each id the piece that the fewest ids share, the last one of these.

    Exported ids begin alike, and so do the ids in the logs; their rare pieces
    lead to few lines that don't mention them.
    """
    length = F.least(F.length("id"), F.lit(PIECE_LENGTH))
    pieces = ids.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("id") - length + 1), lambda i: F.substring("id", i, length))).alias("at", "piece"))
    shared = pieces.groupBy("piece").agg(F.count_distinct("id").alias("ids"))
    return pieces.join(shared, "piece").groupBy("id").agg(F.min_by("piece", F.struct("ids", -F.col("at"))).alias("piece"))


def _possible_mentions(lines: DataFrame, ids: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``(text, run, id)``: hash of a text, a run of id characters in it, and an id whose key piece the run holds."""
    id_set = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()
    chars = sorted(r[0] for r in id_set.select(F.explode(F.split("id", "")).alias("c")).distinct().collect())
    lengths = sorted(r[0] for r in id_set.select(F.least(F.length("id"), F.lit(PIECE_LENGTH)).alias("n")).distinct().collect())
    if not lengths:
        return lines.select(F.lit(0).cast("bigint").alias("text"), F.lit("").alias("run"), F.lit("").alias("id")).where(F.lit(False))
    runs = lines.select(F.xxhash64(text_col).alias("text"),
                        F.explode(F.regexp_extract_all(text_col, F.lit(_char_class(chars)), 0)).alias("run")).where(
        F.length("run") >= lengths[0])
    pieces = F.array_distinct(F.flatten(F.array(*[_windows(F.col("run"), n) for n in lengths])))
    return runs.select("text", "run", F.explode(pieces).alias("piece")).join(_key_pieces(id_set), "piece").select("text", "run", "id")


def mentioned_ids(lines: DataFrame, ids: DataFrame, text_col: str = "line", id_col: str = "id") -> DataFrame:
    """The distinct ids ``(id)`` that occur anywhere in a text, as literal substrings."""
    return _possible_mentions(lines, ids, text_col, id_col).where(F.col("run").contains(F.col("id"))).select("id").distinct()


def semi_join_mentions(lines: DataFrame, ids: DataFrame, text_col: str = "line",
                       id_col: str = "id") -> DataFrame:
    """Rows whose text contains any id as a literal substring (a theta semi join).

    Instead of comparing every line with every id, each id is looked up by one
    short piece of it: texts give their pieces with a hash of the text, and an
    equi join finds the ids that a text may mention.  A semi join by that hash
    then tests these ids in full, so each matching row comes back once and
    repeated rows stay repeated.  Work grows with text size, not with the number
    of ids or their lengths.

    An id can only occur inside a run of the characters that ids are made of,
    so pieces are only taken there.  These characters and the few piece lengths
    are the only values brought to the driver.
    """
    possible = _possible_mentions(lines, ids, text_col, id_col).select("text", "id").distinct()
    return lines.join(possible, (F.xxhash64(lines[text_col]) == possible["text"]) & lines[text_col].contains(possible["id"]), "left_semi")


def campaign_adverts(campaigns: DataFrame) -> DataFrame:
    """Campaign map as distinct ``(campaign_id, advert_id)`` pairs."""
    return (campaigns.select("campaign_id", F.explode("advert_ids").alias("advert_id"))
            .where(F.col("advert_id").isNotNull()).distinct())


def assign_campaigns(responses: DataFrame, campaigns: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` and campaign that responses name adverts of, with the number of these responses.

    A response naming two adverts of one campaign counts once for it; two
    identical response lines count twice.  Responses meet campaigns through
    their adverts, and of the adverts that a response and a campaign share only
    the smallest makes a row, so no pair has to be told apart afterwards.
    Responses that already lie together by some of ``keys`` are not shuffled.
    """
    listed = campaigns.select("campaign_id", F.col("advert_ids").alias("_listed"),
                              F.explode(F.array_distinct("advert_ids")).alias("_advert"))
    named = responses.select(*keys, "advert_ids", F.explode(F.array_distinct("advert_ids")).alias("_advert"))
    return (named.join(listed, "_advert")
            .where(F.col("_advert") == F.array_min(F.array_intersect("advert_ids", "_listed")))
            .groupBy("campaign_id", *keys).agg(F.count(F.lit(1)).alias("rows")))
