from pyspark.sql import functions as F

from conftest import log_rows

from bidtrail.functions.columns import device_class, ws_state
from bidtrail.ingest import ingest_access_log, ingest_profile_targeting
from bidtrail.plans.audience import attribute_catalogue
from bidtrail.plans.inventory import sessions_missing_site, site_param_funnel, slot_sites
from bidtrail.plans.logs import duplicate_lines, json_field_inventory, log_volume, word_count


def test_ws_states(spark):
    queries = ["a=1", "ws=", "ws", "ws=site.example", "wsx=1&ws=v", "ws=&ws=v", "a=1&ws=a=b", "&&ws=x"]
    df = spark.createDataFrame([(q,) for q in queries], "q string")
    got = [r[0] for r in df.select(ws_state("q")).collect()]
    assert got == ["absent", "empty", "empty", "set", "set", "empty", "set", "set"]


def test_device_classes_first_match_wins(spark):
    uas = ["x (iPad; iPhone;)", "x (Linux; Android)", "Windows NT 10", "curl", None, "X11; PlayStation"]
    df = spark.createDataFrame([(u,) for u in uas], "ua string")
    assert [r[0] for r in df.select(device_class("ua")).collect()] == [
        "iPad", "Android", "Windows", "other user agents", "no user agent", "X11"]


def hit(time, query, ua="Agent (iPad; x)", path="/impr", ref=None, iid=None):
    # An invented ad-server hit.
    parts = [f'"time":{time}', f'"path":"{path}"', f'"ua":"{ua}"', f'"query":"{query}"', '"ip":"192.0.2.1"']
    if ref:
        parts.append(f'"ref":"{ref}"')
    if iid:
        parts.append(f'"data":{{"iid":"{iid}","sid":70000}}')
    return "{" + ",".join(parts) + "}"


def test_sessions_missing_site_and_slot_sites(spark):
    lines = [hit(2, "v=2&iid=s1&sid=TOK&ws=&pup=true", ua="Agent (X11; y)"),
             hit(1, "v=2&iid=s1&sid=TOK&pup=true", ua="Agent (iPhone; y)"),
             hit(1, "v=2&iid=s2&sid=TOK&ws=site%C3%A9.example&pup=true"),
             hit(1, "v=2&iid=s2&sid=TOK&ws=", ua="Agent (BB10; y)"),
             hit(1, "v=2&iid=s3&sid=TOK&ws", ua="Agent (BB10; y)", iid="s3"),
             hit(1, "v=2&iid=s4&sid=OTHER&ws=")]
    hits = ingest_access_log(log_rows(spark, "ih_access", lines))
    got = {r.device: (r.sessions, r.pct) for r in sessions_missing_site(hits, "TOK").collect()}
    assert got == {"iPhone": (1, 50.0), "BB10": (1, 50.0)}
    sites = [r.site for r in slot_sites(hits, "TOK").collect()]
    assert sites == ["no ws param", "no ws value", "siteé.example"]


def test_site_param_funnel(spark):
    lines = [hit(1, "ws=a.example", ref="http://r.example/pup/1"),
             hit(1, "ws=adserver.example%2Fx", ref="http://r.example/pup/1"),
             hit(1, "ws=", ref="http://r.example/pup/1"), hit(1, "a=1", ref="http://r.example/pup/1"),
             hit(1, "ws=a", ref="http://r.example/x"), hit(1, "ws=a", path="/view", ref="http://r.example/pup")]
    hits = ingest_access_log(log_rows(spark, "ih_access", lines))
    r = site_param_funnel(hits, "adserver.example").collect()[0]
    assert (r.total, r.popup, r.with_ws, r.valid_ws, r.no_ws) == (6, 4, 3, 1, 1)


def test_attribute_catalogue_groups(spark):
    # Invented profile-key lines; users, publishers, slots and car names are made up.
    def line(user, pub, slot, key, value):
        return (f'2020-03-01 21:25:26.586"Unrecognized or unmapped key: {{"uu":"{user}","publisherId":{pub},'
                f'"slotId":{slot},"key":"{key}","value":"{value}"}}')
    lines = [line(1, 1, 1, "ads20", "Norvik"), line(1, 1, 1, "ads21", "Cobalt"),
             line(2, 1, 1, "ads20", "Norvik"), line(2, 1, 1, "ads21", "Alder"),
             line(3, 1, 1, "ads20", "Sembra"), line(4, 1, 1, "ads20", "Sembra"), line(4, 1, 1, "ads21", "S12"),
             line(5, 1, 1, "ads21", "Lumen"), line(6, 1, 1, "ads30", "DUS"), line(6, 1, 1, "ads31", "A"),
             line(1, 1, 1, "ads21", "Harrow")]
    out = attribute_catalogue(ingest_profile_targeting(log_rows(spark, "profile", lines)))
    got = {r.make: r.models for r in out.collect()}
    assert got == {"Norvik": ["Alder", "Cobalt"], "Sembra": ["", "S12"], "missing car make": ["Lumen"],
                   "key": ["ads30=DUS"]}


def test_word_count_split_rules(spark):
    rows = log_rows(spark, "show", ["a b", " a  b ", "", "   ", "A\tb"])
    got = {r.word: r.n for r in word_count(rows).collect()}
    assert got == {"a": 2, "b": 2, "": 3, "A\tb": 1}


def test_log_volume_duplicates_and_json_paths(spark):
    rows = log_rows(spark, "openrtb_responses", [
        '{"a":1,"r":{"s":[{"b":[{"p":1}]}],"l":[1,2]}}', '{"a":1,"r":{"s":[{"b":[{"p":1}]}],"l":[1,2]}}',
        '{"a":2,"s":"{\\"x\\":1}"}', "cut {"]).select(F.lit("openrtb_log").alias("table_name"), "line", "source_file")
    assert [(r.family, r.lines) for r in log_volume(rows).collect()] == [("openrtb_responses", 4)]
    assert [r.copies for r in duplicate_lines(rows).collect()] == [2]
    paths = {r.path: r.lines for r in json_field_inventory(rows).collect()}
    assert paths == {"a": 3, "r": 2, "r.s[]": 2, "r.s[].b[]": 2, "r.s[].b[].p": 2, "r.l": 2, "s": 1}
