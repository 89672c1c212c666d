"""Window bounds, session boundaries and the skew-safe sessionizer against brute force."""

import random

import brute_force as B
from made_up import T0
from pyspark.sql import functions as F

from paystream.operators import sessions

SEC = 1_000_000


def _frame(spark, rows, schema="k string, t bigint, v double"):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("event_time", F.timestamp_micros("t"))


def test_session_gap_is_exclusive(spark):
    df = _frame(spark, [("a", T0, 1.0), ("a", T0 + 15 * SEC, 2.0), ("a", T0 + 29_999_999, 4.0)])
    got = sessions.sessions(df, ["k"], 15, "v").select(
        F.unix_micros("session_start"), F.unix_micros("session_end"), "messages", "amount_sum").collect()
    assert sorted(tuple(r) for r in got) == [(T0, T0 + 15 * SEC, 1, 1.0),
                                              (T0 + 15 * SEC, T0 + 29_999_999 + 15 * SEC, 2, 6.0)]


def test_sessions_match_brute_force_with_hot_key_and_many_buckets(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None])
        rows.append((key, T0 + rng.randrange(0, 3600 * SEC), float(rng.randrange(0, 100))))
    # runs of events a few seconds apart, so sessions cross many buckets
    t = T0
    for _ in range(300):
        t += rng.randrange(1, 14) * SEC
        rows.append(("chain", t, 1.0))
    df = _frame(spark, rows)
    got = sessions.sessions(df, ["k"], 15, "v", buckets=23).select(
        "k", F.unix_micros("session_start"), F.unix_micros("session_end"), "messages", "amount_sum").collect()
    expected = B.sessions([(t, k, v) for k, t, v in rows])
    assert sorted((tuple(r) for r in got), key=repr) == sorted(expected, key=repr)


def test_sessions_of_a_key_never_overlap(spark):
    rng = random.Random(11)
    rows = [("a", T0 + rng.randrange(0, 900 * SEC), 1.0) for _ in range(500)]
    got = sessions.sessions(_frame(spark, rows), ["k"], 15, "v", buckets=9).orderBy("session_start").collect()
    for prev, cur in zip(got, got[1:]):
        assert prev.session_end <= cur.session_start
