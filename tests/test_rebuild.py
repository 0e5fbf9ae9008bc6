"""Documents rebuilt from a capture that other console text runs through."""

import os

from pyspark.sql.types import StructType

from quarry.sinks.rebuild import rebuild_documents

def test_latest_events_become_documents_and_other_lines_are_kept(spark, workdir):
    schema = StructType.fromDDL("at timestamp, id bigint, amount decimal(12,2), note string")
    # Made-up events and console lines.
    events = [
        '{"at":"2026-03-06T09:01:00.000001Z","id":7,"amount":null,"note":null}',
        '{"at":"2026-03-06T09:00:00.999999Z","id":7,"amount":9999999999.99,"note":"old"}',
        '{"at":"2026-03-06T09:00:00.000000Z","id":8,"amount":0.10,"note":"a\\u2028b\\n{} ] é"}',
        ' {"id":9,"at":"2026-03-06T09:00:00.000000Z"} ',
    ]
    others = [
        "", "  ", "id=7", "[]", "null", "{}", '{"id":7}', '{"id":null,"at":"2026-03-06T09:09:00.000000Z"}', "tab\tand\rreturn",
        events[0][:-1], events[0] + " typed after it", events[0] + "," + events[1], f"[{events[0]}]",
        '{"at":"2026-03-06T09:09:00.000000Z","id":"seven"}', '{"at":"2026-03-06T09:09:00.000000Z","id":7,"amount":"much"}',
    ]
    os.makedirs(f"{workdir}/in")
    for name, lines in ("a", [*others, *events]), ("b", [events[1], events[2]]):
        with open(f"{workdir}/in/{name}.json", "w", newline="") as fh:
            fh.writelines(line + "\n" for line in lines)
    rebuild_documents(spark, f"{workdir}/in", schema, "id", "at", "records", "form", f"{workdir}/docs", f"{workdir}/aside")
    docs = spark.read.parquet(f"{workdir}/docs")
    got = docs.selectExpr("_index", "_type", "_id", "id", "unix_micros(at) % 60000000", "string(amount)", "note")
    assert sorted(map(tuple, got.collect())) == [
        ("records", "form", "7", 7, 1, None, None),
        ("records", "form", "8", 8, 0, "0.10", "a b\n{} ] é"),
        ("records", "form", "9", 9, 0, None, None),
    ]
    aside = spark.read.option("lineSep", "\n").text(f"{workdir}/aside")
    assert sorted(r.value for r in aside.collect()) == sorted(others)
