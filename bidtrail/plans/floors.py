"""Floor prices: what past auctions of a slot would have earned at other floors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidtrail.functions.columns import impression_key
from bidtrail.operators.bids import rank_bids, top_bidder_by_auction
from bidtrail.plans.auctions import NORMALISED_BIDS_SQL, bids_from_folder
from bidtrail.plans.slot_yield import OFFERED_SLOTS_SQL, impression_day, offered_slots
from bidtrail.sources.folder import LogFolder

TOTAL = "decimal(28,7)"


def auction_slots(auctions: DataFrame, requests: dict[str, DataFrame]) -> DataFrame:
    """``auctions`` with the ``slot_id`` that good requests name for their impression; those without one are left out."""
    openrtb, native, exchange = offered_slots(requests)
    slots = openrtb.union(native).union(exchange).where(impression_day("impression_id").isNotNull()).groupBy(
        "impression_id").agg(F.min("slot_id").alias("slot_id")).where("slot_id IS NOT NULL")
    return auctions.withColumn("impression_id", impression_key("auction_id")).join(slots, "impression_id")


def floor_price_advice(auctions: DataFrame) -> DataFrame:
    """Per slot the floor at which its auctions would have earned most under second-price rules.

    ``auctions`` has ``slot_id``, ``top_price`` and ``second_price`` (null with
    one bidder).  At a floor, an auction whose top bid reaches it earns the larger
    of the floor and the second price.  So a floor ``f`` earns ``f`` for each
    auction with ``second < f <= top``, and the second prices from ``f`` up; only
    the two best prices of an auction can be the best floor.

    Both sums run over prices from the top.  They are taken first over whole
    cents and then inside each cent, so even a slot with most of all auctions
    never has more prices in one sort than a cent or the range of cents holds.
    """
    second = F.coalesce("second_price", F.lit(0).cast("decimal(18,7)"))
    no, nothing = F.lit(0), F.lit(0).cast("decimal(18,7)")
    point = lambda price, top, second_, amount: F.struct(
        price.alias("price"), top.alias("tops"), second_.alias("seconds"), amount.alias("amount"))
    points = auctions.select("slot_id", F.explode(F.array(
        point(F.col("top_price"), F.lit(1), no, nothing), point(second, no, F.lit(1), second), point(nothing, no, no, nothing))).alias("p"))
    sums = ["tops", "seconds", "amount"]
    prices = points.groupBy("slot_id", F.col("p.price").alias("price")).agg(
        *(F.sum(f"p.{c}").cast(TOTAL if c == "amount" else "bigint").alias(c) for c in sums)).withColumn(
        "cent", F.floor(F.col("price") * 100))
    higher = Window.partitionBy("slot_id").orderBy(F.desc("cent")).rowsBetween(Window.unboundedPreceding, -1)
    cents = prices.groupBy("slot_id", "cent").agg(*(F.sum(c).alias(c) for c in sums)).select(
        "slot_id", "cent", *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in sums))
    inside = Window.partitionBy("slot_id", "cent").orderBy(F.desc("price")).rowsBetween(Window.unboundedPreceding, 0)
    # Fixed precisions keep all seven decimals; sums and products of decimals would trade them for room.
    kinds = {"tops": "decimal(12,0)", "seconds": "decimal(12,0)", "amount": TOTAL}
    tops, seconds, amount = (F.sum(c).over(inside).cast(kinds[c]) + F.col(f"{c}_above").cast(kinds[c]) for c in sums)
    floors = prices.join(cents, ["slot_id", "cent"]).select("slot_id", "price", tops.cast("bigint").alias("sold"), (tops - seconds).alias("at_floor"), amount.alias("amount"))
    earned = (F.col("price") * F.col("at_floor") + F.col("amount")).cast(TOTAL)
    best = floors.withColumn("earned", earned).groupBy("slot_id").agg(
        F.max("sold").alias("auctions"), F.max(F.struct("earned", (-F.col("price")).alias("low"), "sold")).alias("best"),
        F.max(F.when(F.col("price") == 0, F.col("earned"))).alias("earned_without"))
    return best.select("slot_id", "auctions", (-F.col("best.low")).cast("decimal(18,7)").alias("floor"), "best.sold",
                       F.col("best.earned"), "earned_without")


def run_floor_price_advice(spark: SparkSession, root: str) -> DataFrame:
    logs = LogFolder(spark, root)
    bids = bids_from_folder(logs).where("status = 'bid' AND price > 0")
    requests = {family: logs.good(family) for family in ("openrtb_requests", "native_requests", "exchange_requests")}
    return floor_price_advice(auction_slots(top_bidder_by_auction(rank_bids(bids)), requests))


# Expected-result SQL for the tests (DuckDB, raw tables as views under their names): every floor is tried on every auction.
FLOOR_PRICE_ADVICE_SQL = f"""
WITH best AS (
  SELECT auction_id, partner, MAX(price) AS price FROM ({NORMALISED_BIDS_SQL}) WHERE status = 'bid' AND price > 0 GROUP BY ALL),
bids AS (SELECT slot_id, auction_id, price FROM best JOIN ({OFFERED_SLOTS_SQL}) ON id = left(auction_id, 18)),
auctions AS (
  SELECT slot_id, auction_id, MAX(price) AS top, coalesce(list_sort(list(price), 'DESC')[2], 0) AS second FROM bids GROUP BY ALL),
floors AS (SELECT slot_id, price AS floor FROM bids UNION SELECT slot_id, 0 FROM bids),
tried AS (
  SELECT slot_id, floor, COUNT(*) AS auctions, COUNT(*) FILTER (WHERE top >= floor) AS sold,
         coalesce(SUM(greatest(floor, second)) FILTER (WHERE top >= floor), 0) AS earned
  FROM floors JOIN auctions USING (slot_id) GROUP BY ALL)
SELECT slot_id, auctions, floor, sold, earned, (SELECT earned FROM tried z WHERE z.slot_id = t.slot_id AND z.floor = 0)
FROM tried t QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY earned DESC, floor) = 1
"""
