from bidtrail.plans import deals, reports
from bidtrail.sinks import write_lines, write_report


def test_records_with_line_breaks_stay_one(spark, scratch):
    # Made-up values that hold separators, quotes and line breaks.
    odd = spark.createDataFrame([('a\tb"', "c\nd\r\n"), ("", None), ("x,y", '"\n"')], "a string, b string")
    write_report(odd, f"{scratch}/table", sep=",")
    write_lines(odd, f"{scratch}/lines")
    write_report(odd.limit(0), f"{scratch}/none", sep=",")
    count = lambda name, **kind: [r.records for r in reports.written_records(
        spark, name, reports.Report(write_lines, **kind), f"{scratch}/{name}").collect()]
    assert count("table", separator=",") == count("lines") == [3] and count("none", separator=",") == []
