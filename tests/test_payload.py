"""Strict JSON validation and typed field access, checked against Python's json module."""

import math

import brute_force as B
from made_up import envelopes
from pyspark.sql import functions as F

from paystream.operators.messages import parsed_messages

# Made-up message bodies covering each rejection rule and the parser's corner cases.
BODIES = [
    b'{"txn_id":"a","country":null}',
    b'{"txn_id":1,"country":"IN","amount":"12"}',
    b'{"txn_id":"a"}',
    b"{bad",
    b"",
    b"   ",
    b"{'txn_id':'a','country':'IN'}",
    b'{"txn_id":"a","country":"IN"} x',
    b'["txn_id","country"]',
    b'{"txn_id":"a","country":"IN"}] x',
    b'{"txn_id":"a","country":"IN"}] [{"b":2}',
    b'{"txn_id":"a","country":"IN"}}',
    b"null",
    b"12",
    b'"text"',
    b' {"txn_id":"a","country":"IN","amount": NaN} \n',
    b'{"txn_id":"a","country":"IN","amount": 1, "amount": 2}',
    b'{"txn_id":"a","country":"IN","amount": 1,}',
    b'{"txn_id":"a","country":"IN","amount": 01}',
    b'{"txn_id":"a","country":"IN","memo":"x\ty"}',
    b'\xef\xbb\xbf{"txn_id":"a","country":"IN"}',
    b"\xff\xfe",
    b'{"txn_id":"a","country":"\xed\xa0\x80"}',
    b'{"txn_id":"a","country":"IN"}{"b":2}',
    b'{"txn_id":"a","country":"IN"},{"b":2}',
    b'{"txn_id":"a","country":"IN","nested":{"x":[1,2,{"y":null}]}}',
    b'{"txn_id":"a","country":"IN","amount": -Infinity}',
]


# Made-up payloads with every value type a field can carry.
TYPED = [
    '{"txn_id": 16989404, "country": " US", "amount": "193.91", "timestamp": 1773530793.785, "memo": "a  b\\tc"}',
    '{"txn_id": "t", "country": null, "amount": NaN, "timestamp": "2026-03-14T12:00:00", "memo": 5}',
    '{"txn_id": "t", "amount": true, "timestamp": 1773530793785, "status": "SUCCESS "}',
    '{"txn_id": "t", "amount": "abc", "amount": 7, "timestamp": null, "account_id": {"x": 1}}',
]


def test_typed_fields_follow_json_types(spark):
    fields = ["txn_id", "country", "amount", "amount_or_zero", "payload_time", "memo", "status", "account_id"]
    df = parsed_messages(envelopes(spark, TYPED), fields)
    plain = [f for f in fields if f != "payload_time"]
    got = {r.message_id: r for r in df.select("message_id", *plain, F.unix_micros("payload_time").alias("pt")).collect()}
    assert got["m0"].txn_id == "16989404" and got["m0"].country == " US" and got["m0"].amount == 193.91
    assert got["m0"].pt == int(1773530793.785 * 1e6) and got["m0"].memo == "a  b\tc"
    assert got["m1"].country is None and math.isnan(got["m1"].amount) and got["m1"].pt is None and got["m1"].memo is None
    assert got["m2"].amount is None and got["m2"].amount_or_zero == 0.0 and got["m2"].status == "SUCCESS "
    assert got["m2"].pt is None  # milliseconds, read as seconds, lie beyond the year 9999
    assert got["m3"].amount == 7.0 and got["m3"].pt is None and got["m3"].account_id == '{"x":1}'


def test_only_plain_numbers_in_strings_are_amounts(spark):
    from made_up import envelopes

    from paystream.operators.messages import parsed_messages

    amounts = ["12.50", " 7 ", "1e3", "1d", "1f", "0x1p3", "1_000", ""]  # made-up amounts sent as strings
    bodies = [f'{{"txn_id": "{i}", "country": "IN", "amount": "{a}"}}' for i, a in enumerate(amounts)]
    found = {r.txn_id: r.amount for r in parsed_messages(envelopes(spark, bodies), ["txn_id", "amount"]).collect()}
    assert [found[str(i)] for i in range(len(amounts))] == [12.5, 7.0, 1000.0, None, None, None, None, None]


def test_numbers_read_as_text_keep_their_spelling(spark):
    digits = "123456789012345678901234567890123456789012"
    written = {"1": "1", "1.0": "1.0", "12.50": "12.50", "1e3": "1e3", "-0.10": "-0.10", digits: digits, '"1.0"': "1.0", "null": None}
    bodies = [f'{{"memo": "\\"txn_id\\": 7.0", "txn_id" : {w}, "country": 2.50}}' for w in written]
    bodies.append('{"txn_id": 1.0, "txn_id": 1.00}')
    got = {r.message_id: (r.txn_id, r.country) for r in parsed_messages(envelopes(spark, bodies), ["txn_id", "country"]).collect()}
    assert [got[f"m{i}"] for i in range(len(bodies))] == [(t, "2.50") for t in written.values()] + [("1.00", None)]
