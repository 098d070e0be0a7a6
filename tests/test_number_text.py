"""Numbers keep the spelling that they were sent with.  The records are made up for the test."""

import json

from aerofeed import schemas as S
from aerofeed.operators import records as R

LONG = "12345678901234567890123456789012345678901234"
SENT = {"flight_number": "1.50", "reg_number": "1e3", "flag": LONG, "hex": "-0", "updated": "1700000000", "lat": "1.50",
        "status": r'"a \\ \" 5, é: 7"', "dep_iata": r'"\\"', "arr_iata": '"1.50"'}
RECORD = "{" + ", ".join(f'"{f}": {SENT.get(f, "null")}' for f in S.RECORD_FIELDS) + f', "more": [1.50, "7", {LONG}]' + "}"
WANT = ("accepted", "1.50", "1e3", LONG, "-0", 1700000000, 1.5, 'a \\ " 5, é: 7', "\\", "1.50", None)
FIELDS = ["outcome", "flight_number", "reg_number", "flag", "hex", "updated", "lat", "status", "dep_iata", "arr_iata", "type"]


def fields(df):
    return [tuple(r[f] if f != "type" else r.aircraft_icao for f in FIELDS) for r in df.collect()]


def test_message_fields(spark):
    assert fields(R.classify_messages(spark.createDataFrame([(RECORD.encode(),)], "value binary"))) == [WANT]


def test_feed_records(spark):
    elements = [RECORD, "5", '"6"', r'"7 \" {"', "1.50", "null", "[1e3]", LONG, "{}", '"{\\"a\\": 1.50}"']
    for more in "", " ":
        body = '{"request": 1.50, "response": [' + f",{more}".join(elements) + "]}"
        df = R.explode_records(spark.createDataFrame([("s", body)], "snapshot_id string, body string"))
        got = [r.record_json for r in df.orderBy("pos").collect()]

        def exact(text):
            return json.loads(text, parse_int=lambda n: ("number", n), parse_float=lambda n: ("number", n))

        assert [exact(x) for x in got] == [exact(x) for x in elements]
        assert fields(R.classify_variants(df, json_col="record_json").filter("pos = 0")) == [WANT]
