"""User hooks, co-grouping, lookups and routing on small built rows."""

import math


from paystream.operators import cogroup, enrich, routing


def test_cogroup_keeps_repeats_nulls_and_missing_sides(spark):
    # made-up customers and cities
    names = spark.createDataFrame([("C1", "Alice"), ("C2", "Bob"), ("C3", "Charlie"), ("C3", None), (None, "Nul")], "k string, v string")
    cities = spark.createDataFrame([("C1", "New York"), ("C2", "London"), ("C1", "Tokyo"), ("C4", "Paris"), (None, "Void")], "k string, v string")
    got = {r.k: (r.names, r.cities) for r in cogroup.cogroup("k", {"names": (names, "k", "v"), "cities": (cities, "k", "v")}).collect()}
    assert got["C1"] == (["Alice"], ["New York", "Tokyo"])
    assert got["C3"] == ([None, "Charlie"], [])
    assert got["C4"] == ([], ["Paris"])
    assert got[None] == (["Nul"], ["Void"])


def test_lookup_defaults_and_overwrites_currency(spark):
    dim = spark.createDataFrame([("IN", "India", "INR"), ("UK", "United Kingdom", "GBP")], "country string, full_name string, currency string")
    df = spark.createDataFrame([("1", "IN", "EUR"), ("2", "GB", "EUR"), ("3", "in", None), ("4", None, "EUR")], "id string, country string, currency string")
    got = {r.id: (r.country, r.country_full_name, r.currency) for r in enrich.lookup_enrich(df, dim).collect()}
    assert got == {"1": ("IN", "India", "INR"), "2": ("GB", "Unknown Country", "USD"),
                   "3": ("in", "Unknown Country", "USD"), "4": (None, "Unknown Country", "USD")}


def test_convert_currency_unlisted_rate_is_one(spark):
    rates = spark.createDataFrame([("INR", 0.012), ("EUR", 1.10)], "currency string, rate_to_usd double")
    df = spark.createDataFrame([("T1", 1000.0, "INR"), ("T2", 50.0, "EUR"), ("T3", 100.0, "USD"), ("T4", None, "EUR"), ("T5", 3.0, None)],
                               "id string, amount double, currency string")
    got = {r.id: r.amount_usd for r in enrich.convert_currency(df, rates).collect()}
    assert got == {"T1": 1000.0 * 0.012, "T2": 50.0 * 1.10, "T3": 100.0, "T4": None, "T5": 3.0}


def test_routing_rules(spark):
    rows = [("SUCCESS", "50000"), ("SUCCESS", "50000.01"), ("SUCCESS", "nan"), ("SUCCESS", "inf"), ("PENDING", "90000"),
            ("FAILED", "N/A"), ("SUCCESS\t", " 1e5"), ("success", "10"), ("SUCCESS", "1_000"), ("SUCCESS", "")]
    df = spark.createDataFrame(rows, "status string, amount string")
    got = [(r.amount, r.route) for r in routing.route_transactions(df).collect()]
    assert sorted(got) == sorted([("50000", "normal"), ("50000.01", "high_value"), ("nan", "normal"), ("inf", "high_value"),
                                  ("90000", "failed"), (" 1e5", "high_value"), ("10", "failed")])


def test_branches_are_separate_outputs(spark):
    df = spark.createDataFrame([("1", "SUCCESS"), ("2", "FAILED"), ("3", "PENDING"), ("4", "success"), ("5", None)], "id string, status string")
    branches = routing.branch_by_value(df, "status", ["SUCCESS", "FAILED", "PENDING"])
    assert {k: [r.id for r in v.collect()] for k, v in branches.items()} == {"SUCCESS": ["1"], "FAILED": ["2"], "PENDING": ["3"]}


def test_landing_files_read_without_headers(spark, scratch):
    import os

    from paystream.sources import read_landing_files, transactions

    header = "transaction_id,account_id,customer_id,transaction_type,amount,currency,transaction_timestamp,merchant_name,branch_code,status"
    # made-up landing files: a header, two transactions, a blank line and a short line; one header has changed, and
    # one file holds the usual header once more among its lines
    for name, body in [("a.csv", ["1,A,C,T,10,INR,t,m,B1,SUCCESS", "", "2,A,C,T,20,INR,t,m,B1,FAILED"]),
                       ("b.csv", ['3,A,C,T,5,INR,t,"x,y",B2,SUCCESS', "junk", header])]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("\n".join([header if name == "a.csv" else "id,account", *body]) + "\n")
    lines = read_landing_files(spark, scratch)
    assert sorted(r.line for r in lines.collect())[0].startswith("1,")
    txns = transactions(lines, keep=("file_name",))
    assert sorted(r.transaction_id for r in txns.collect()) == ["1", "2", "3", "transaction_id"]
    assert lines.where("line = '3,A,C,T,5,INR,t,\"x,y\",B2,SUCCESS'").count() == 1


def test_kafka_records_become_envelopes(spark):
    import datetime as dt

    from paystream.sources import envelopes_from_kafka

    # made-up Kafka records with and without an id header
    t = dt.datetime(2026, 3, 14, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(b"k", b'{"a":1}', "txns", 0, 7, t, [("msg-id", b"M1")]), (None, b"{}", "txns", 1, 9, t, [])]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    got = sorted(r.message_id for r in envelopes_from_kafka(df, "msg-id").collect())
    assert got == ["M1", "txns/1/9"]
