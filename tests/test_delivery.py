from conftest import log_rows, rows_of

from bidtrail.ingest import ingest_access_log, ingest_exchange_requests
from bidtrail.plans.delivery import sessions_by_gap


def _hit(at, query="a=1&iid=7", path="/imp", data=""):
    return f'{{"time":{1772600000000 + at},"path":"{path}","query":"{query}"{data}}}'


def test_a_session_ends_after_more_than_the_gap(spark):
    # Made-up hits in milliseconds after a start; ten minutes are 600000.
    lines = [_hit(0), _hit(0), _hit(600_000, path="/clk"), _hit(1_200_001), _hit(1_200_002),
             _hit(5, query="iid=", data=',"data":{"iid":"8"}'), _hit(6, query="xiid=7")]
    got = rows_of(sessions_by_gap(ingest_access_log(log_rows(spark, "ih_access", lines))),
                  "impression_id", "session_no", "duration_ms", "hits", "clicks")
    assert got == [("7", 1, 600_000, 3, 1), ("7", 2, 1, 2, 0), ("8", 1, 0, 1, 0)]


def test_a_leading_error_that_nests_objects_is_skipped(spark):
    # Made-up exchange requests behind an error object with a nested object and with a brace in a text.
    request = '{"width":300,"page_url":"http://x.example/\u2028a"}'
    lines = [f'1, {{"request_error_id":5,"detail":{{"a":1}}}}, {request}', f'2, {{"request_error_id":5,"text":"}}"}}, {request}',
             f'3, {{"request_error_id":5}}, {request}']
    got = rows_of(ingest_exchange_requests(log_rows(spark, "exchange_requests", lines)), "request_id", "width", "page_url",
                  "reject_reason")
    assert got == [(n, "300", "http://x.example/\u2028a", None) for n in "123"]
