import pytest

from bidtrail.plans.bidding import learn_win_rates, log_losses, run_win_probability, score_bids

BIDS = "auction_id string, partner int, price decimal(18,7), won boolean"


def _bids(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(a, p, Decimal(price), won) for a, p, price, won in rows], BIDS)


def test_rates_fall_back_to_larger_groups(spark):
    # Made-up bids: partner 1 wins 20 of 20 at a low price, partner 2 none of 20.
    past = _bids(spark, [(str(i), 1 + i % 2, "0.1", i % 2 == 0) for i in range(40)])
    later = _bids(spark, [("a", 1, "0.2", True), ("b", 2, "0.2", False), ("c", 3, "0.2", False), ("d", 1, "9", False)])
    model = learn_win_rates(past)
    got = {r.auction_id: r.probability for r in score_bids(later, model).collect()}
    assert got == pytest.approx({"a": 0.75, "b": 0.25, "c": 0.5, "d": 0.5})
    empty = score_bids(later, learn_win_rates(past.limit(0)))
    assert [r.probability for r in empty.collect()] == [0.5] * 4


def test_later_bids_are_scored_better_than_by_the_overall_rate(spark, data_dir):
    scored = run_win_probability(spark, f"{data_dir}/sf0.1")
    rows = scored.collect()
    assert len(rows) == len({(r.auction_id, r.partner) for r in rows}) >= 1000
    share = sum(r.won for r in rows) / len(rows)
    # Even the scored bids' own share, which no model can know, is the harder yardstick.
    model = spark.createDataFrame([(1, 0, 1000, round(1000 * share))], "partner int, price_step long, bids long, wins long")
    losses = log_losses(spark.createDataFrame(rows, scored.schema), model).first()
    assert losses.model_loss <= 0.95 * losses.share_loss
