"""Decoding order messages and setting unusable ones aside."""

import datetime as dt
import json

from marketlens.functions.codecs import encode_activity_value
from marketlens.operators.activity import decode_orders, validate_order_messages
from marketlens.schemas import ACTIVITY_SCHEMA, TOPIC_RECORD_SCHEMA

GOOD = {"customer_id": "c", "location": "Kızılyaka", "seller_id": "s", "order_date": "2024-12-30T10:15:00.000+03:00",
        "order_id": "o", "price": 12.5, "product_id": "p", "status": "Created"}


def _records(spark, values):
    rows = [(None, v if isinstance(v, bytes) else v.encode("utf-8"), "orders", 0, i, dt.datetime(2024, 12, 30), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_decode_and_validate(spark):
    escaped = json.dumps(GOOD, ensure_ascii=True)
    literal = json.dumps(GOOD, ensure_ascii=False)
    extra = json.dumps({**GOOD, "channel": "app"})
    missing = json.dumps({k: v for k, v in GOOD.items() if k != "seller_id"})
    no_offset = json.dumps({**GOOD, "order_date": "2024-12-30 10:15:00"})
    # Made-up malformed messages for the test.
    quoted_price = json.dumps({**GOOD, "price": "12.5"})
    numeric_id = json.dumps({**GOOD, "customer_id": 5})
    boolean_status = json.dumps({**GOOD, "status": True})
    quoted_key_in_text = json.dumps({**GOOD, "customer_id": 'say "location": 5', "seller_id": None})
    values = [escaped, literal, extra, missing, no_offset, quoted_price, "ping", literal[:40], "", "[1, 2]",
              numeric_id, boolean_status, quoted_key_in_text]
    records = _records(spark, values)
    decoded = {r.offset: r for r in decode_orders(records).collect()}
    assert sorted(decoded) == [0, 1, 2, 3, 4, 12]
    assert decoded[0].location == decoded[1].location == "Kızılyaka"
    assert decoded[3].seller_id is None and decoded[2].price == 12.5
    reasons = {r.offset: r.reason for r in validate_order_messages(records).collect()}
    assert reasons == {4: "bad_order_date", 5: "malformed", 6: "malformed", 7: "malformed", 8: "malformed",
                       9: "malformed", 10: "malformed", 11: "malformed"}
    assert decoded[12].customer_id == 'say "location": 5' and decoded[12].seller_id is None


def test_only_whole_well_typed_objects_decode(spark):
    # Made-up messages for the test: good ones, then malformed ones.
    good = json.dumps(GOOD)
    accepted = [json.dumps({**GOOD, "note": {"status": 5}}), json.dumps({**GOOD, "note": [{"a": 1}], "x": 2}),
                json.dumps({**GOOD, "note": [{"a": 1}]}), good.replace('"status"', '"statu\\u0073"')]
    rejected = [good + " junk", good + good, good + "," + good, good.replace('"', "'"), good.replace("12.5", "NaN"),
                good.replace("12.5", '"NaN"'), good.replace("12.5", '"Infinity"'), good.encode().replace(b'"o"', b'"\xff"'),
                "null", good + '],"x":[' + good, good + "]}", good + " ] }", good.replace('"status": "Created"', '"statu\\u0073": 5')]
    decoded = [r.offset for r in decode_orders(_records(spark, accepted + rejected)).collect()]
    assert sorted(decoded) == list(range(len(accepted)))


def test_encode_activity_round_trip(spark):
    rows = [(3, 7, 'Ala"çam\\Yeri', 1735553700000), (1, 1, None, 1735554000000)]
    df = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    values = [r.v for r in df.select(encode_activity_value().alias("v")).collect()]
    assert values[0] == '{"seller_count":3,"product_count":7,"location":"Ala\\"çam\\\\Yeri","date":1735553700000}'
    assert json.loads(values[1]) == {"seller_count": 1, "product_count": 1, "date": 1735554000000}
    assert [json.loads(v).get("location") for v in values] == ['Ala"çam\\Yeri', None]
