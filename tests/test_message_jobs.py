"""The batch message jobs against plain-Python statements of their rules on the stored tables."""

import collections
import math
import os

import brute_force as B
import pytest
from pyspark.sql import functions as F

from paystream.plans import messages as M
from paystream.plans import streams as S


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small, odd):
    d = small if request.param == "small" else odd
    rows = B.load(os.path.join(d, "txn_messages.parquet"))
    msgs = B.messages(rows)
    parsed = {k: m for k, m in msgs.items() if m["obj"] is not None}
    dim = {r["country"]: r for r in B.load(os.path.join(d, "country_dim.parquet"))}
    rates = {r["currency"]: r["rate_to_usd"] for r in B.load(os.path.join(d, "fx_rates.parquet"))}
    return d, msgs, parsed, dim, rates


def test_validation_labels(spark, data):
    d, msgs, *_ = data
    assert B.normal(B.rows_of(M.message_validation_labels(spark, d))) == B.normal([(k, m["reason"]) for k, m in msgs.items()])


def test_country_amount_pairs_and_combine(spark, data):
    d, _, parsed, *_ = data
    exp = [(k, B.text(m["obj"], "country"), B.number_or_zero(m["obj"], "amount")) for k, m in parsed.items()]
    assert B.normal(B.rows_of(M.country_amount_pairs(spark, d))) == B.normal(exp)
    totals = collections.defaultdict(float)
    for _, c, a in exp:
        totals[c] += a
    assert B.normal(B.rows_of(M.user_combine_per_key(spark, d))) == B.normal(totals.items())


def test_clean_and_filter_and_processor(spark, data):
    d, _, parsed, *_ = data
    exp = []
    for k, m in parsed.items():
        s = m["obj"].get("status")
        s = ("UNKNOWN" if s is None else B.text(m["obj"], "status")).upper()
        a = B.number_or_zero(m["obj"], "amount")
        if s == "SUCCESS" and a > 100:
            exp.append((k, B.text(m["obj"], "txn_id"), a, s))
    assert B.normal(B.rows_of(M.clean_and_filter(spark, d))) == B.normal(exp)
    assert B.normal(B.rows_of(M.user_process_rows(spark, d))) == B.normal(exp)


def test_enrichment_and_currency(spark, data):
    d, _, parsed, dim, rates = data
    exp = []
    for k, m in parsed.items():
        c = B.text(m["obj"], "country")
        hit = dim.get(c)
        exp.append((k, B.text(m["obj"], "txn_id"), c, B.number(m["obj"], "amount"),
                    hit["full_name"] if hit else "Unknown Country", hit["currency"] if hit else "USD"))
    assert B.normal(B.rows_of(M.enriched_messages(spark, d))) == B.normal(exp)
    usd = []
    for k, m in parsed.items():
        a, c = B.number(m["obj"], "amount"), B.text(m["obj"], "currency")
        usd.append((k, a, c, None if a is None else a * rates.get(c, 1.0)))
    assert B.normal(B.rows_of(M.convert_currency(spark, d))) == B.normal(usd)


def test_memo_tokens(spark, data):
    d, _, parsed, *_ = data
    words = [(k, t) for k, m in parsed.items() if isinstance(m["obj"].get("memo"), str) for t in m["obj"]["memo"].split(" ")]
    assert B.normal(B.rows_of(M.memo_words(spark, d))) == B.normal(words)
    assert B.normal(B.rows_of(M.memo_long_words_upper(spark, d))) == B.normal([(k, t.upper()) for k, t in words if len(t) > 3])
    assert B.normal(B.rows_of(M.memo_word_counts(spark, d))) == B.normal(collections.Counter(t for _, t in words).items())


def test_keyed_counts(spark, data):
    d, _, parsed, dim, _ = data
    countries = collections.Counter(B.text(m["obj"], "country") for m in parsed.values())
    assert B.normal(B.rows_of(M.lookup_miss_counts(spark, d))) == B.normal([(c, n, c in dim) for c, n in countries.items()])
    keys = collections.Counter(k for m in parsed.values() for k in m["obj"])
    assert B.normal(B.rows_of(M.payload_key_counts(spark, d))) == B.normal(keys.items())
    sums = collections.defaultdict(float)
    for m in parsed.values():
        sums[B.text(m["obj"], "account_id")] += B.number_or_zero(m["obj"], "amount")
    assert B.normal(B.rows_of(M.account_amount_sum(spark, d))) == B.normal(sums.items())


def test_windows_and_lateness(spark, data):
    d, _, parsed, *_ = data
    c = B.tumbling_counts((m["event_time"], B.text(m["obj"], "status")) for m in parsed.values())
    assert B.normal(B.rows_of(M.batch_window_count(spark, d))) == B.normal([(w, w + 10 * B.SEC, k, n) for (w, k), n in c.items()])
    dropped = B.late_drops(list(parsed.values()))
    assert sorted(r[0] for r in B.rows_of(M.late_message_audit(spark, d))) == sorted(dropped)
    kept = collections.Counter((B.window_start(m["event_time"], 10), B.text(m["obj"], "country"))
                               for k, m in parsed.items() if k not in dropped)
    assert B.normal(B.rows_of(S.stream_late_count(spark, d))) == B.normal([(w, w + 10 * B.SEC, k, n) for (w, k), n in kept.items()])


def test_approximations_within_bounds(spark, data):
    d, _, parsed, *_ = data
    accounts = collections.defaultdict(set)
    amounts = collections.defaultdict(list)
    for m in parsed.values():
        c = B.text(m["obj"], "country")
        if B.text(m["obj"], "account_id") is not None:
            accounts[c].add(B.text(m["obj"], "account_id"))
        a = B.number(m["obj"], "amount")
        if a is not None and not math.isnan(a):
            amounts[c].append(a)
    for c, est in M.approx_distinct_accounts_per_country(spark, d).collect():
        assert abs(est - len(accounts[c])) <= 0.05 * len(accounts[c])
    for c, *qs in M.approx_amount_quantiles_per_country(spark, d).collect():
        vals = sorted(amounts[c])
        n = len(vals)
        for q, got in zip((0.5, 0.9, 0.99), qs):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)
