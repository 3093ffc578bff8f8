"""Plan checks: no Python evaluation, scans prune by file name, joins are not nested loops."""

from bidtrail.plans import inventory, reconciliation


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_shares_broadcast_only_a_one_row_total(spark, data_dir):
    text = plan_text(inventory.run_sessions_missing_site(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastNestedLoopJoin") == 1
    assert "HashAggregate(keys=[], functions=[sum(" in text


def test_family_filter_reaches_the_scan(spark, data_dir):
    df = reconciliation.run_campaign_reconciliation(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "StringStartsWith(source_file,opt_responses-)" in text
    assert "ReadSchema: struct<line:string,source_file:string>" in text


def test_hits_sessions_use_partial_aggregation(spark, data_dir):
    text = plan_text(inventory.run_sessions_missing_site(spark, f"{data_dir}/sf0.001"))
    assert "partial_" in text and "collect_list" not in text


def test_each_line_is_parsed_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    text = plan_text(reconciliation.run_campaign_reconciliation(spark, root))
    assert text.count("from_json(") == 2
    text = plan_text(reconciliation.run_unnotified_bids(spark, root))
    assert text.count("from_json(") == 2
