"""Stream jobs on small made-up message files: replays in several micro-batches must give the
batch result, restarts must neither lose nor repeat, and bad input must stop the strict job."""

import json
import shutil
import os

import pytest
from made_up import T0, envelopes
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paystream.operators import sessions
from paystream.operators.messages import parsed_messages
from paystream.plans import messages, streams
from paystream.session import setting
from paystream.sources import message_stream, read_messages, read_table
from paystream.streaming import jobs, late_counts
from paystream.streaming.control import dropped_by_watermark, finish

SEC = 1_000_000


def _bodies(n, start=0):
    # made-up transaction messages: three countries, one burst every 7 seconds
    out = []
    for i in range(start, start + n):
        body = {"txn_id": f"t{i}", "country": ["IN", "US", None][i % 3], "amount": float(i % 13),
                "timestamp": (T0 + i * 2 * SEC) / 1e6}
        out.append((f"m{i}", T0 + i * 2 * SEC + (i % 7) * SEC, json.dumps(body)))
    return out


def _write_batches(spark, folder, batches):
    """Each batch becomes one file; written in order so the file source reads them in order."""
    for i, rows in enumerate(batches):
        envelopes(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"b{i:03d}"))


def _stream(spark, folder):
    return message_stream(spark, folder, file_glob="*.parquet", max_files_per_trigger=1, recursive=True)


def test_session_stream_equals_batch_sessions(spark, scratch):
    rows = _bodies(90)
    _write_batches(spark, f"{scratch}/in", [rows[:30], rows[30:60], rows[60:]])
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    finish(jobs.session_job(_stream(spark, f"{scratch}/in"), out, "country", 15, delay="1 minute", until_caught_up=True))
    got = jobs.session_result(spark, out, "country")
    msgs = parsed_messages(envelopes(spark, rows), ["country", "amount_or_zero"])
    batch = sessions.sessions(msgs, ["country"], 15, "amount_or_zero")
    cols = ["country", "session_start", "session_end", "messages", "amount_sum"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, batch.select(*cols).collect()), key=repr)


def test_table_job_fails_before_start_without_table(spark, scratch):
    dim = spark.createDataFrame([("IN", "India", "INR")], "country string, full_name string, currency string")
    with pytest.raises(ValueError):
        jobs.enrich_to_table(spark, _stream(spark, scratch), dim, "no_such_table", f"{scratch}/ck")


def test_dead_letter_files_once_across_restart(spark, scratch):
    rows = [("ok", T0, json.dumps({"txn_id": "a", "country": "IN"})), ("bad", T0 + SEC, "{bad"),
            ("utf", T0 + 2 * SEC, b"\xff\xfe"), ("miss", T0 + 3 * SEC, json.dumps({"txn_id": "b"}))]
    _write_batches(spark, f"{scratch}/in", [rows[:2], rows[2:], [rows[1]]])
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    first = jobs.dead_letter_files(_stream(spark, f"{scratch}/in"), out, flush_every="0 seconds")
    while first.lastProgress is None:
        first.awaitTermination(0.05)
    first.stop()
    finish(jobs.dead_letter_files(_stream(spark, f"{scratch}/in"), out, until_caught_up=True))
    got = spark.read.schema("raw_payload string, error_reason string, window_start timestamp, event_date date").json(out.sink)
    assert sorted((r.raw_payload, r.error_reason) for r in got.collect()) == [
        ("FFFE", "invalid_utf8"), ('{"txn_id": "b"}', "missing_required"), ("{bad", "malformed_json")]


def test_strict_decode_stops_on_bad_message(spark, scratch):
    good = [("a", T0, '{"x": 1}'), ("b", T0, "null"), ("c", T0, "[1, 2]")]
    _write_batches(spark, f"{scratch}/good", [good])
    out = jobs.Outputs(f"{scratch}/sink1", f"{scratch}/ck1")
    finish(jobs.strict_decode(_stream(spark, f"{scratch}/good"), out, until_caught_up=True))
    assert sorted(r.body for r in spark.read.parquet(out.sink).collect()) == ["[1, 2]", "null", '{"x": 1}']
    _write_batches(spark, f"{scratch}/bad", [good + [("d", T0, '{"x": 1} trailing')]])
    out = jobs.Outputs(f"{scratch}/sink2", f"{scratch}/ck2")
    with pytest.raises(StreamingQueryException):
        finish(jobs.strict_decode(_stream(spark, f"{scratch}/bad"), out, until_caught_up=True))


def test_strict_decode_takes_repeated_keys(spark, scratch):
    bodies = ['{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 2}, "c": [3]}']
    _write_batches(spark, f"{scratch}/in", [[(str(i), T0, body) for i, body in enumerate(bodies)]])
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    finish(jobs.strict_decode(_stream(spark, f"{scratch}/in"), out, until_caught_up=True))
    assert sorted(r.body for r in spark.read.parquet(out.sink).collect()) == bodies


def test_late_count_stream_emits_running_totals(spark, scratch):
    base = (T0 // (10 * SEC)) * 10 * SEC
    body = json.dumps({"txn_id": "x", "country": "IN"})
    batches = [[("a", base + 1 * SEC, body), ("b", base + 2 * SEC, body)], [("c", base + 12 * SEC, body)],
               [("d", base + 13 * SEC, body)], [("e", base + 3 * SEC, body)], [("f", base + 25 * SEC, body)],
               [("g", base + 4 * SEC, body)], [("h", base + 26 * SEC, body)], [("i", base + 5 * SEC, body)]]
    _write_batches(spark, f"{scratch}/in", batches)
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    query = finish(jobs.late_count_job(_stream(spark, f"{scratch}/in"), out, 10, "10 seconds", until_caught_up=True))
    log = spark.read.parquet(out.sink).where(F.unix_micros("window_start") == base).orderBy("batch_id")
    totals = [r["count"] for r in log.collect()]
    assert totals[0] == 2 and totals[-1] == 4 and totals == sorted(totals)
    final = jobs.latest_totals(spark, out, ["country"]).where(F.unix_micros("window_start") == base).first()
    assert final["count"] == totals[-1]
    assert dropped_by_watermark(query) == 1  # i; Spark applies a batch's watermark one batch later, so g still counts


def test_window_job_on_an_empty_stream(spark, scratch):
    envelopes(spark, []).write.parquet(f"{scratch}/in/b000")
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    finish(jobs.window_job(_stream(spark, f"{scratch}/in"), out, ["country"], ["country"],
                           {"count": F.count(F.lit(1))}, 10, until_caught_up=True))
    assert jobs.window_result(spark, out, ["country"], ["count"]).count() == 0


def test_typed_landing_lands_each_message_once_across_restart(spark, scratch):
    rows = _bodies(30)
    redelivery = ("m3", T0 + 3 * 2 * SEC + 3 * SEC, rows[3][2])
    _write_batches(spark, f"{scratch}/in", [rows[:10], rows[10:20] + [redelivery], rows[20:]])
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    first = jobs.ingest_typed(_stream(spark, f"{scratch}/in"), out, every="0 seconds")
    while first.lastProgress is None:
        first.awaitTermination(0.05)
    first.stop()
    finish(jobs.ingest_typed(_stream(spark, f"{scratch}/in"), out, until_caught_up=True))
    landed = spark.read.parquet(out.sink)
    assert landed.count() == 30 and landed.select("message_id").distinct().count() == 30


def test_messages_hours_late_are_kept_and_redeliveries_dropped(spark, scratch):
    body = json.dumps({"txn_id": "x", "country": "IN"})
    late = ("late", T0 - 7 * 3600 * SEC, body)
    _write_batches(spark, f"{scratch}/in", [[("a", T0, body)], [("b", T0 + 60 * SEC, body)], [late], [("c", T0 + 90 * SEC, body), late, ("a", T0, body)]])
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    finish(jobs.stream_rows(_stream(spark, f"{scratch}/in"), out, lambda rows: rows.select("message_id"), ["country"], until_caught_up=True))
    assert sorted(r.message_id for r in out.read(spark).collect()) == ["a", "b", "c", "late"]


def test_an_event_in_an_open_window_is_counted_though_the_watermark_is_past_it(spark, scratch):
    base = (T0 // (10 * SEC)) * 10 * SEC
    body = json.dumps({"txn_id": "x", "country": "IN"})
    _write_batches(spark, f"{scratch}/in", [[("a", base + 1 * SEC, body)], [("b", base + 18 * SEC, body)], [("c", base + 18 * SEC, body)], [("d", base + 5 * SEC, body)]])
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    finish(jobs.late_count_job(_stream(spark, f"{scratch}/in"), out, 10, "10 seconds", until_caught_up=True))
    totals = {r["window_start"].second % 20 - base // SEC % 20: r["count"] for r in jobs.latest_totals(spark, out, ["country"]).collect()}
    assert sorted(totals.values()) == [2, 2]


def test_late_messages_are_counted_until_the_watermark_passes_their_window(spark, scratch):
    base = (T0 // (10 * SEC)) * 10 * SEC
    body = json.dumps({"txn_id": "x", "country": "IN"})
    # Made-up seconds of event time, in order of arrival. The window [0, 10) closes once 20 has been seen.
    seconds = [[1, 12], [3, 18], [4, 21], [5, 9], [26]]
    batches = [[(f"m{i}-{s}", base + s * SEC, body) for s in group] for i, group in enumerate(seconds)]
    for i, rows in enumerate(batches):
        received = {r[0]: base + (100 * i + n) * SEC for n, r in enumerate(rows)}
        frame = envelopes(spark, rows).withColumn("received_at", F.timestamp_micros(F.create_map(
            *[F.lit(x) for pair in received.items() for x in pair])[F.col("message_id")]))
        frame.coalesce(1).write.parquet(f"{scratch}/in/b{i:03d}")
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    finish(late_counts.count_with_lateness(_stream(spark, f"{scratch}/in"), out, until_caught_up=True))
    log = spark.read.parquet(out.sink).where(F.unix_micros("window_start") == base).orderBy("batch_id")
    assert [(r["batch_id"], r["count"]) for r in log.collect()] == [(0, 1), (1, 2), (2, 3)]
    assert sorted(r.message_id for r in late_counts.dropped_messages(spark, out).collect()) == ["m3-5", "m3-9"]


@pytest.fixture(scope="module")
def cut_stream(spark, small, tmp_path_factory):
    """The stored stream in four files, in order of arrival."""
    folder, stored, low = str(tmp_path_factory.mktemp("cut")), read_messages(spark, small), None
    at = F.unix_micros("received_at")
    cuts = stored.select(F.percentile(at, F.array(*[F.lit(q / 4) for q in range(1, 4)])).alias("q")).first().q
    for i, high in enumerate([*cuts, None]):
        part = stored.where((F.lit(low is None) | (at > F.lit(low))) & (F.lit(high is None) | (at <= F.lit(high))))
        part.coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        low = high
    return folder


def _same_rows(a, b):
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_counts_survive_a_crash_after_each_write(spark, small, scratch, cut_stream):
    crashes = [(name, batch) for batch in (0, 2) for name in ("totals", "counted", "late", "open", "progress")]

    def crash(name, batch_id):
        if (name, batch_id) in crashes:
            crashes.remove((name, batch_id))
            raise RuntimeError("made-up crash")

    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    for _ in range(len(crashes)):
        with pytest.raises(StreamingQueryException):
            finish(late_counts.count_with_lateness(_stream(spark, cut_stream), out, until_caught_up=True, after_write=crash))
    finish(late_counts.count_with_lateness(_stream(spark, cut_stream), out, until_caught_up=True, after_write=crash))
    columns = ["window_start", "window_end", "country", "count"]
    _same_rows(jobs.latest_totals(spark, out, ["country"]).select(*columns), streams.stream_late_count(spark, small))
    _same_rows(late_counts.dropped_messages(spark, out), messages.late_message_audit(spark, small))
    assert spark.read.parquet(f"{out.sink}-open").count() < 100  # only windows that may still change are kept


def test_stage_totals_go_on_after_a_crash(spark, small, scratch, cut_stream):
    dim, crashes = read_table(spark, small, "country_dim"), [0, 2]

    def crash(batch_id):
        if batch_id in crashes:
            crashes.remove(batch_id)
            raise RuntimeError("made-up crash")

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            finish(jobs.enrich_stage_counts(_stream(spark, cut_stream), dim, f"{scratch}/ck", until_caught_up=True, after_write=crash))
    finish(jobs.enrich_stage_counts(_stream(spark, cut_stream), dim, f"{scratch}/ck", until_caught_up=True, after_write=crash))
    _same_rows(jobs.stage_totals(spark, f"{scratch}/ck"), streams.enrich_stage_counts(spark, small))


def test_all_clean_counts_are_printed(spark, small, monkeypatch):
    printed = []
    monkeypatch.setattr(jobs, "foreach_partition_print", lambda rows, column: printed.extend(r[column] for r in rows.collect()))
    streams.dead_letter_alerts(spark, small)
    counts = streams.validated_window_counts(spark, small)
    lines = counts.select(F.format_string("CLEAN %s %s: %d", F.col("window_start").cast("string"), "country", "count")).collect()
    assert sorted(p for p in printed if p.startswith("CLEAN")) == sorted(r[0] for r in lines)


def test_sessions_of_a_busy_key_are_made_in_several_tasks(spark, scratch, monkeypatch):
    body = lambda country: json.dumps({"txn_id": "x", "country": country, "amount": 1})
    # Made-up messages: one country pays every 10 seconds without end, in both batches; others pay now and then.
    busy = [(f"b{i}", T0 + i * 10 * SEC, body("IN")) for i in range(400)]
    rare = [(f"r{i}", T0 + i * 40 * SEC, body("US")) for i in range(50)]
    _write_batches(spark, f"{scratch}/in", [busy[::2] + rare[:20], busy[1::2] + rare[20:]])
    tasks, store = [], sessions.materialize

    def watched(rows, name):
        stored = store(rows, name)
        if name == "local_sessions":
            tasks.append(stored.where("country = 'IN'").select("_b").distinct().count())
        return stored

    monkeypatch.setattr(sessions, "materialize", watched)
    out = jobs.Outputs(f"{scratch}/sink", f"{scratch}/ck")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):  # so that few rows are spread as many are
        finish(jobs.session_job(_stream(spark, f"{scratch}/in"), out, "country", until_caught_up=True))
    got = sorted((r.country, r.messages, r.amount_sum) for r in jobs.session_result(spark, out, "country").collect())
    assert got == [("IN", 400, 400.0)] + [("US", 1, 1.0)] * 50
    assert min(tasks) > 1


def test_a_replay_leaves_the_session_as_it_was(spark, small):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.getAll.get(key)
    spark.conf.unset(key)
    try:
        set_before = spark.conf.getAll.get(key)
        streams.stream_high_value_alerts(spark, small)
        assert spark.conf.getAll.get(key) == set_before
    finally:
        spark.conf.set(key, before)
