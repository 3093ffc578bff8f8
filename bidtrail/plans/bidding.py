"""How likely bids are to win at their price, learned from past auctions."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.functions.columns import auction_key
from bidtrail.ingest.common import good_rows
from bidtrail.operators.bids import normalise_bids
from bidtrail.sources.folder import LogFolder
from bidtrail.sources.storage import shared_folder

#: Auctions before this time are learned from, later ones are scored.
LEARN_UNTIL = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
#: Bids of one partner share a win rate when their prices lie in the same step.
PRICE_STEP = 0.5
#: A rate starts from this many bids at the rate of all partners' bids in its price step, so that few bids say little.
PRIOR_BIDS = 20


def bids_with_result(bids: DataFrame, openrtb_notifications: DataFrame, native_notifications: DataFrame) -> DataFrame:
    """``(auction_id, partner, price, won)``: each partner's highest bid in an auction and whether it won.

    The exchange sends no win notices, so its bids are left out, and so are
    auction ids that aren't 20 digits, because they tell no time.
    """
    placed = bids.where("format IN ('native', 'openrtb') AND status = 'bid'").where(
        F.col("auction_id").rlike("^[0-9]{20}$")).groupBy("auction_id", "partner").agg(F.max("price").alias("price"))
    won = (good_rows(openrtb_notifications).where("win").select("auction_id", F.col("tpid").alias("partner"))
           .union(good_rows(native_notifications).where("win").select(auction_key("request_id"), "partner"))
           .distinct().withColumn("won", F.lit(True)))
    return placed.join(won, ["auction_id", "partner"], "left").select(
        "auction_id", "partner", "price", F.coalesce("won", F.lit(False)).alias("won"))


def _before(time: dt.datetime) -> Column:
    """Whether an auction began before ``time``; its id holds the epoch milliseconds."""
    return F.substring("auction_id", 6, 13).cast("bigint") < int(time.timestamp() * 1000)


def _price_step() -> Column:
    return F.floor(F.col("price").cast("double") / PRICE_STEP).alias("price_step")


def learn_win_rates(bids: DataFrame) -> DataFrame:
    """``(partner, price_step, bids, wins)``: the model, one row for each partner and step of the price.

    Rows add up, so models of different days can be joined by summing them.
    """
    return bids.groupBy("partner", _price_step()).agg(
        F.count("*").alias("bids"), F.count_if("won").alias("wins"))


def score_bids(bids: DataFrame, model: DataFrame) -> DataFrame:
    """``bids`` and ``probability``, the chance to win by partner and price.

    A partner without past bids in a price step takes the rate of all partners
    there, and a step without any takes that of all bids; without past bids the
    chance is one half.
    """
    rate = lambda wins, count, prior: (F.coalesce(wins, F.lit(0)) + PRIOR_BIDS * prior) / (
        F.coalesce(count, F.lit(0)) + PRIOR_BIDS)
    overall = model.agg(((F.coalesce(F.sum("wins"), F.lit(0)) + 1) / (F.coalesce(F.sum("bids"), F.lit(0)) + 2)).alias("overall"))
    steps = model.groupBy("price_step").agg(F.sum("bids").alias("step_bids"), F.sum("wins").alias("step_wins"))
    # The cross join adds one row's value.
    joined = bids.withColumn("price_step", _price_step()).join(steps, "price_step", "left").join(
        model, ["partner", "price_step"], "left").crossJoin(F.broadcast(overall))
    of_step = rate(F.col("step_wins"), F.col("step_bids"), F.col("overall"))
    return joined.select(*bids.columns, rate(F.col("wins"), F.col("bids"), of_step).alias("probability"))


def log_losses(scored: DataFrame, model: DataFrame) -> DataFrame:
    """One row: scored bids, their mean log loss, and that of giving each the past bids' share of wins."""
    share = model.agg((F.sum("wins") / F.sum("bids")).alias("share"))
    loss = lambda p: F.avg(-F.log(F.when(F.col("won"), p).otherwise(1 - p)))
    return scored.crossJoin(F.broadcast(share)).agg(
        F.count("*").alias("bids"), loss(F.col("probability")).alias("model_loss"), loss(F.col("share")).alias("share_loss"))


def run_win_probability(spark: SparkSession, root: str, learn_until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Learn from the auctions before ``learn_until``, store the model in a new folder, and score the later bids."""
    logs = LogFolder(spark, root)
    bids = bids_with_result(
        normalise_bids(logs.ingested("native_responses"), logs.ingested("openrtb_responses"),
                       logs.ingested("exchange_responses")),
        logs.ingested("openrtb_notifications"), logs.ingested("native_notifications"))
    path = f"{shared_folder(spark, 'win_rates', root)}/{uuid.uuid4().hex}"
    learn_win_rates(bids.where(_before(learn_until))).write.parquet(path)
    return score_bids(bids.where(~_before(learn_until)), spark.read.parquet(path))
