"""Made-up message envelopes for tests."""


T0 = 1_773_489_600_000_000  # 2026-03-14 12:00:00 UTC in microseconds


def envelopes(spark, bodies, start=T0, step=1_000_000):
    """Made-up deliveries for the given bodies: ids m0, m1, ...; one second apart by default."""
    from paystream.sources.messages import ENVELOPE_SCHEMA
    import datetime as dt

    def ts(us):
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)

    rows = []
    for i, b in enumerate(bodies):
        if isinstance(b, tuple):
            mid, t, body = b
        else:
            mid, t, body = f"m{i}", start + i * step, b
        if isinstance(body, str):
            body = body.encode("utf-8")
        rows.append((mid, ts(t), ts(t + 500_000), 1, bytearray(body)))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
