"""Reports over several tables, the deduplicated and refreshed table, and typed times."""

import collections
import os

import brute_force as B
import pytest
from pyspark.sql import functions as F

from paystream.functions.timefmt import landing_time
from paystream.plans import reports, streams
from paystream.sources import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small, odd):
    return small if request.param == "small" else odd


def _body_fields(data, table):
    rows = [r for r in B.load(os.path.join(data, f"{table}.parquet")) if r["line_no"] != 1 and r["line"]]
    return [f for f in (r["line"].split(",") for r in rows) if len(f) >= 10]


def _first_received(data):
    out = {}
    for r in B.load(os.path.join(data, "txn_messages.parquet")):
        key = (r["received_at"], r["event_time"], r["value"])
        out[r["message_id"]] = min(out.get(r["message_id"], key), key)
    return [obj for obj in (B.parse(v)[1] for _, _, v in out.values()) if obj is not None]


def test_reconciliation_lists_what_one_side_holds(spark, data):
    csv = collections.Counter(f[0] for f in _body_fields(data, "message_files"))
    sent = collections.Counter(t for t in (B.text(o, "txn_id") for o in _first_received(data)) if t is not None)
    expected = {(k, "csv", n) for k, n in csv.items() if k not in sent} | {(k, "stream", n) for k, n in sent.items() if k not in csv}
    got = [tuple(r) for r in reports.csv_message_reconciliation(spark, data).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_kyc_exposure_counts_each_payment_once(spark, data):
    listed = collections.defaultdict(set)
    for r in B.load(os.path.join(data, "accounts.parquet")):
        listed[r["account_id"]].add(r["kyc_status"])
    totals = collections.defaultdict(lambda: [0, 0.0, 0, 0.0])

    def add(account, currency, at, amount):
        found = listed.get(account, set())
        listing = "unlisted" if not found else "single" if len(found) == 1 else "conflicting"
        row = totals[listing, next(iter(found)) if listing == "single" else None, currency]
        row[at] += 1
        row[at + 1] += amount

    for f in _body_fields(data, "txn_files"):
        amount = f[4].strip()
        if f[9].strip() == "SUCCESS" and "_" not in amount:
            try:
                add(f[1], f[5], 0, float(amount))
            except ValueError:
                pass
    for m in B.parsed(B.load(os.path.join(data, "txn_messages.parquet"))).values():
        amount = B.number(m["obj"], "amount")
        if m["obj"].get("status") == "SUCCESS" and amount is not None:
            add(B.text(m["obj"], "account_id"), B.text(m["obj"], "currency"), 2, amount)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.account_kyc_exposure(spark, data).collect()}
    assert got.keys() == totals.keys()
    for key, (n, a, m, b) in totals.items():
        assert got[key] == (n, pytest.approx(a, nan_ok=True) if n else None, m, pytest.approx(b, nan_ok=True) if m else None)


@pytest.mark.parametrize("key", ["country", "account_id"])
def test_streamed_sessions_equal_batch(spark, small, key):
    job = streams.stream_session_sum if key == "country" else streams.account_session_sum
    streamed = job(spark, small)
    batch = streams.stored_sessions(spark, small, key).select(*streamed.columns)

    def rows(df):
        return sorted(repr(tuple(r)) for r in df.withColumn("amount_sum", F.round("amount_sum", 4)).collect())

    assert rows(streamed) == rows(batch)


def test_landing_times(spark):
    cases = {
        "2026-03-14T15:47:09Z": 1773503229, "2026-03-14 15:47:09": 1773503229, "14/03/2026 15:47": 1773503220,
        "1773503229": 1773503229, "2026-03-14 15:47:09Z": None, "2026-03-14T15:47:09": None, "2026-02-30 10:00:00": None,
        "31/04/2026 10:00": None, "2026-03-14 24:00:00": None, "2026-03-14 23:59:60": None, "0000-01-01 00:00:00": None,
        "9999999999999": None, " 1773503229": None, "1773503229\r": None, "": None, "1/3/2026 10:00": None, None: None,
        "99999999999999999999999": None, "0001-01-01T00:00:00Z": -62135596800, "9999-12-31 23:59:59": 253402300799,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", F.unix_seconds(landing_time(F.col("t"))).alias("s"))
    assert {r.t: r.s for r in df.collect()} == cases
