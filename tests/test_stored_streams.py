"""Jobs over the stored message stream against plain-Python statements of their rules."""

import collections
import datetime as dt
import os

import brute_force as B
import pytest

from paystream.plans import messages as M
from paystream.plans import streams as S


@pytest.fixture(scope="module")
def data(small):
    msgs = B.messages(B.load(os.path.join(small, "txn_messages.parquet")))
    parsed = {k: m for k, m in msgs.items() if m["obj"] is not None}
    dim = {r["country"]: r for r in B.load(os.path.join(small, "country_dim.parquet"))}
    return small, msgs, parsed, dim


def _same(df, expected):
    expected = list(expected)
    assert expected and B.normal(B.rows_of(df)) == B.normal(expected)


def _windows(counts, size_s=10):
    return [(w, w + size_s * B.SEC, k, n) for (w, k), n in counts.items()]


def _raw(m):
    return m["value"].hex().upper() if m["reason"] == "invalid_utf8" else m["value"].decode()


def _fields(m, *names):
    return tuple(B.text(m["obj"], n) for n in names)


def test_filtered_streams(spark, data):
    d, _, parsed, _ = data
    ok = {k: m for k, m in parsed.items() if (B.text(m["obj"], "status") or "").strip() == "SUCCESS"}
    exact = [(k, *_fields(m, "txn_id", "country"), B.number(m["obj"], "amount"), "SUCCESS") for k, m in ok.items() if m["obj"]["status"] == "SUCCESS"]
    _same(S.stream_filter_success(spark, d), exact)
    high = [(k, *_fields(m, "txn_id", "country"), B.number(m["obj"], "amount"), m["event_time"]) for k, m in ok.items() if (B.number(m["obj"], "amount") or 0) > 50000]
    assert B.normal(B.rows_of(S.stream_high_value_alerts(spark, d))) == B.normal(high)


def test_enriched_and_typed_streams(spark, data):
    d, _, parsed, dim = data
    looked_up = []
    for k, m in parsed.items():
        hit = dim.get(B.text(m["obj"], "country"), {"full_name": "Unknown Country", "currency": "USD"})
        looked_up.append((k, *_fields(m, "txn_id", "country"), B.number(m["obj"], "amount"), hit["full_name"], hit["currency"]))
    _same(S.lookup_enrich_stream(spark, d), looked_up)
    _same(S.message_ingest_typed(spark, d), [
        (k, m["event_time"], m["received_at"], *_fields(m, "txn_id", "country", "status", "currency", "account_id"),
         B.number(m["obj"], "amount"), B.payload_time_micros(m["obj"]), m["value"].decode()) for k, m in parsed.items()])


def test_windowed_streams(spark, data):
    d, _, parsed, dim = data
    countries = [(m["event_time"], B.text(m["obj"], "country")) for m in parsed.values()]
    _same(S.stream_tumbling_count(spark, d), _windows(B.tumbling_counts(countries)))
    _same(S.stream_sliding_count(spark, d), _windows(B.sliding_counts(countries), 30))
    _same(S.account_velocity_count(spark, d), _windows(B.tumbling_counts((m["event_time"], B.text(m["obj"], "account_id")) for m in parsed.values())))
    sums = collections.defaultdict(lambda: [0, 0.0])
    for m in parsed.values():
        name = dim.get(B.text(m["obj"], "country"), {"full_name": "Unknown Country"})["full_name"]
        total = sums[B.window_start(m["event_time"], 10), name]
        total[0] += 1
        total[1] += B.number_or_zero(m["obj"], "amount")
    _same(S.stream_enriched_window_sum(spark, d), [(w, w + 10 * B.SEC, k, *total) for (w, k), total in sums.items()])


def test_session_streams(spark, data):
    d, _, parsed, _ = data
    def found(key):
        return B.sessions((m["event_time"], B.text(m["obj"], key), B.number_or_zero(m["obj"], "amount")) for m in parsed.values())
    _same(S.stream_session_sum(spark, d), [(k, start, end, total) for k, start, end, _, total in found("country")])
    _same(S.account_session_sum(spark, d), found("account_id"))


def test_rejects_and_clean_counts(spark, data):
    d, msgs, _, _ = data
    dead = {k: m for k, m in msgs.items() if m["reason"]}
    _same(S.dead_letter_files(spark, d), [(_raw(m), m["reason"], B.window_start(m["event_time"], 10)) for m in dead.values()])
    _same(S.dead_letter_alerts(spark, d), [(k, m["reason"], _raw(m)) for k, m in dead.items()])
    _same(S.dead_letter_reason_per_window(spark, d), _windows(B.tumbling_counts((m["event_time"], m["reason"]) for m in dead.values())))
    clean = [(m["event_time"], B.text(m["obj"], "country")) for m in msgs.values() if not m["reason"]]
    _same(S.validated_window_counts(spark, d), _windows(B.tumbling_counts(clean)))


def test_batch_jobs_over_messages(spark, data):
    d, _, parsed, _ = data
    stamped = M.ingest_time_stamp(spark, d)
    assert stamped.where("ingest_time is null").count() == 0 and stamped.count() == len(B.load(os.path.join(d, "txn_messages.parquet")))
    times = [(k, m["event_time"], B.payload_time_micros(m["obj"])) for k, m in parsed.items()]
    _same(M.event_time_from_payload(spark, d), [(k, t, p, None if p is None else (t - p) / 1e6) for k, t, p in times])
    branches = [(k, *_fields(m, "txn_id", "status")) for k, m in parsed.items() if m["obj"].get("status") in ("SUCCESS", "FAILED", "PENDING")]
    _same(M.branch_by_status(spark, d), branches)

    def clock(micros):
        return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).strftime("%H:%M:%S")

    counts = B.tumbling_counts((m["event_time"], B.text(m["obj"], "status")) for m in parsed.values())
    _same(M.window_report_lines(spark, d), [
        (f"Time Window [{clock(w)} to {clock(w + 10 * B.SEC)}] ──> Result: {k} happened {n} times",) for (w, k), n in counts.items()])
    used = collections.Counter(B.text(m["obj"], "txn_id") for m in parsed.values())
    table = {r["txn_id"] for r in B.load(os.path.join(d, "enriched_txn.parquet"))}
    _same(M.duplicate_txn_ids(spark, d), [(t, n, t in table) for t, n in used.items() if t is not None and (n > 1 or t in table)])


def test_account_groups_and_accumulated_amounts(spark, data):
    d, _, parsed, _ = data
    accounts, amounts = collections.defaultdict(list), collections.defaultdict(list)
    for k, m in parsed.items():
        accounts[B.text(m["obj"], "account_id")].append((m["event_time"], k, B.text(m["obj"], "country")))
        amounts[B.text(m["obj"], "country")].append(B.number_or_zero(m["obj"], "amount"))
    accounts.pop(None, None)
    want = []
    for account, sent in accounts.items():
        before = None
        for _, k, country in sorted(sent):
            tag = "unknown" if country is None else "first" if before is None else "same" if country == before else "moved"
            want.append((k, account, country, before, tag))
            before = country or before if country != "" else ""
    _same(M.user_process_groups(spark, d), want)
    order = lambda x: (x != x, x)
    found = {r.country: (r["mean"], r.largest) for r in M.user_accumulate_per_key(spark, d).collect()}
    assert found.keys() == amounts.keys()
    for country, values in amounts.items():
        assert found[country][0] == pytest.approx(sum(values) / len(values), nan_ok=True)
        assert found[country][1] == pytest.approx(sorted(values, key=order, reverse=True)[:3], nan_ok=True)


def test_schema_drift(spark, data):
    d, _, parsed, _ = data
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    seen = collections.defaultdict(list)
    for m in parsed.values():
        for key, value in m["obj"].items():
            seen[key, names.get(type(value), "number")].append(m["event_time"])
    _same(M.payload_schema_drift(spark, d), [(k, t, k in M.DECLARED_KEYS, len(x), min(x), max(x)) for (k, t), x in seen.items()])
