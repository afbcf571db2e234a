"""Streams equal the batch reports over the lines that are not late, whatever the
micro-batch size, and a stop and restart on the same checkpoints changes nothing."""

import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadwatch.operators import feed, radar, stops, traffic, zone
from roadwatch.session import scratch_path
from roadwatch.sources.feed_text import feed_text_stream, read_feed_text
from roadwatch.streaming import jobs as streams
from roadwatch.streaming import on_time, windows
from roadwatch.streaming.on_time import on_time_reports, write_on_time_reports
from roadwatch.streaming.source import feed_line_stream

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def make_feed(seed=5, n_files=12, resend=True):
    """Made-up feed files: a few vehicles moving through the zone or stopping, files that
    arrive late or twice, and invalid lines."""
    rng = random.Random(seed)
    files, line_id = [], 0
    for f in range(n_files):
        lines = []
        base = 300 * f
        for vid in range(1, 8):
            for k in range(10):
                t = base + 30 * k + vid
                stopped = vid in (3, 4) and 3 <= k <= 8
                seg = 52 + (k // 2) if vid % 2 else 56 - (k // 2)
                spd = 0 if stopped else rng.choice([55, 62, 70, 95])
                lines.append(f"{t},{vid},{spd},0,1,{vid % 2 == 0 and 1 or 0},{seg},{1000 * vid if stopped else 5000 + k}")
        lines += ["Time,VID,Spd,XWay,Lane,Dir,Seg,Pos", "", "1,2,3.0,4,5,6,7,8"]
        arrived = START + dt.timedelta(seconds=base + 330)
        files.append([f, arrived, lines])
    # One file arrives again much later, and one file arrives out of order.
    if resend:
        files.append([n_files, START + dt.timedelta(seconds=300 * n_files + 400), files[3][2]])
    files[n_files - 2][1], files[n_files - 1][1] = files[n_files - 1][1], files[n_files - 2][1]
    rows = []
    for file_id, arrived, lines in files:
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, file_id, no, text, f"in/f{file_id}.csv", arrived))
    return rows


def land(rows, folder, file_ids=None):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("line_id", pa.int64()), ("file_id", pa.int64()), ("line_no", pa.int32()),
                        ("line", pa.string()), ("file_name", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC"))])
    by_file = {}
    for r in rows:
        by_file.setdefault(r[1], []).append(r)
    order = sorted(by_file, key=lambda f: (by_file[f][0][5], f))
    for seq, f in enumerate(order):
        if file_ids is not None and f not in file_ids:
            continue
        items = by_file[f]
        path = os.path.join(folder, f"{seq:06d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in items], schema=schema), path)
        stamp = int(items[0][5].timestamp()) * 10**9 + seq * 10**6
        os.utime(path, ns=(stamp, stamp))
    return order


def tables(spark, rows):
    lines = spark.createDataFrame([r[:4] for r in rows], "line_id long, file_id long, line_no int, line string")
    files = spark.createDataFrame(sorted({(r[1], r[4], r[5]) for r in rows}), "file_id long, file_name string, arrived_at timestamp")
    return lines, files


def rows_of(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


REPORTS = [
    "accidents", "accident_incidents", "avgspeedfines", "avgspeedfines_full_zone", "segment_minute_traffic", "accidents_consecutive",
]


def expected(spark, rows, delay):
    lines, files = tables(spark, rows)
    on_time = feed.watermarked_reports(lines, files, delay)
    return {
        "accidents": rows_of(stops.accidents(on_time)),
        "accident_incidents": rows_of(stops.accident_incidents(on_time)),
        "avgspeedfines": rows_of(zone.avg_speed_fines(on_time)),
        "avgspeedfines_full_zone": rows_of(zone.avg_speed_fines_full_zone(on_time)),
        "segment_minute_traffic": rows_of(traffic.segment_minute_traffic(on_time)),
        "accidents_consecutive": rows_of(stops.accidents_consecutive(on_time)),
    }


def written(spark, work, name):
    return rows_of(spark.read.parquet(f"{work}/out/{name}"))


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """State of a small feed in two partitions, so that micro-batches are quick."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_streams_equal_the_batch_reports(spark):
    rows = make_feed()
    work = scratch_path(spark, "stream")
    land(rows, f"{work}/landing")
    streams.run_feed_reports(feed_line_stream(spark, f"{work}/landing", 5), work, f"{work}/out", REPORTS)
    streams.finish_feed_reports(spark, work, f"{work}/out", REPORTS)
    for name, wanted in expected(spark, rows, 600).items():
        assert wanted and written(spark, work, name) == wanted, name


def test_vehicles_with_a_common_state_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(windows, "VEHICLE_GROUPS", 1)
    rows = make_feed(seed=5)
    work = scratch_path(spark, "one-group")
    order = land(rows, f"{work}/ignored")
    for some in (order[:7], order[7:]):
        land(rows, f"{work}/landing", set(some))
        streams.run_feed_reports(feed_line_stream(spark, f"{work}/landing", 100), work, f"{work}/out", ["accidents_consecutive"])
    streams.finish_feed_reports(spark, work, f"{work}/out", ["accidents_consecutive"])
    assert written(spark, work, "accidents_consecutive") == expected(spark, rows, 600)["accidents_consecutive"]


def test_restart_from_checkpoint_changes_nothing(spark):
    rows = make_feed(seed=9)
    work = scratch_path(spark, "restart")
    order = land(rows, f"{work}/ignored")
    reports = ["accidents", "accident_incidents", "accidents_consecutive"]
    counts = []
    for some in (order[:7], [], order[7:]):
        land(rows, f"{work}/landing", set(some))
        streams.run_feed_reports(feed_line_stream(spark, f"{work}/landing", 4), work, f"{work}/out", reports)
        counts.append(sum(written(spark, work, "accidents").values()))
    # Rows come as soon as their windows close, and a run without new files adds none.
    assert 0 < counts[0] == counts[1] < counts[2]
    streams.finish_feed_reports(spark, work, f"{work}/out", reports)
    wanted = expected(spark, rows, 600)
    for name in reports:
        assert written(spark, work, name) == wanted[name], name


def test_streams_without_windows(spark):
    rows = make_feed(seed=3)
    work = scratch_path(spark, "plain")
    land(rows, f"{work}/landing")
    lines, _ = tables(spark, rows)
    valid = feed.ingest_with_quarantine(lines).where(F.col("accepted"))
    stream = feed_line_stream(spark, f"{work}/landing", 3)
    streams.run_speed_fines_stream(stream, f"{work}/out/fines", f"{work}/ck1", csv=False)
    assert written(spark, work, "fines") == rows_of(radar.speed_fines(valid))
    streams.run_latest_positions_stream(stream, f"{work}/latest", f"{work}/ck2")
    latest = {(r["vid"], r["time_s"], r["line_id"]) for r in streams.latest_positions(spark, f"{work}/latest").collect()}
    want = valid.groupBy("vid").agg(F.max(F.struct("time_s", "line_id")).alias("m")).select("vid", "m.*")
    assert latest == {tuple(r) for r in want.collect()}
    streams.run_ingest_stream(stream, f"{work}/out/typed", f"{work}/ck3")
    streams.run_quarantine_stream(stream, f"{work}/out/rejected", f"{work}/ck4")
    assert sum(written(spark, work, "typed").values()) == valid.count()
    assert sum(written(spark, work, "rejected").values()) == len(rows) - valid.count()


def test_text_files_stream_into_the_reports(spark):
    """Feed files as text give the reports of the landed feed, and rejected lines name their file and line."""
    rows = make_feed(seed=4)
    work = scratch_path(spark, "text-stream")
    local = work[len("file:"):] if work.startswith("file:") else work
    by_file = {}
    for r in rows:
        by_file.setdefault((r[5], r[1], r[4]), []).append(r[3])
    for seq, ((arrived, _, name), texts) in enumerate(sorted(by_file.items())):
        path = f"{local}/landing/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write("".join(t + ("\r\n" if seq % 2 else "\n") for t in texts))
        os.utime(path, ns=(int(arrived.timestamp()) * 10**9 + seq * 10**6,) * 2)
    streams.run_telematics_feed_stream(feed_text_stream(spark, f"{work}/landing", 4), work, f"{work}/out")
    streams.finish_telematics_feed_stream(spark, work, f"{work}/out")
    found = Counter(map(tuple, streams.telematics_stream_lines(spark, f"{work}/out").collect()))
    want = expected(spark, rows, 600)
    lines, _ = tables(spark, rows)
    want["speedfines"] = rows_of(radar.speed_fines(feed.ingest_with_quarantine(lines).where("accepted")))
    plain = Counter()
    for name in ("speedfines", "avgspeedfines", "accidents"):
        for row, n in want[name].items():
            plain[(name, None, None, ",".join(map(str, row)))] += n
    for (_, _, name), texts in by_file.items():
        for no, text in enumerate(texts, 1):
            if text in ("", "1,2,3.0,4,5,6,7,8") or text.startswith("Time"):
                plain[("rejected", name, no, text)] += 1
    assert found == plain
    counts = {tuple(r) for r in streams.telematics_stream_counts(spark, f"{work}/out").collect()}
    assert counts == {(name, sum(n for row, n in plain.items() if row[0] == name)) for name in ("speedfines", "avgspeedfines", "accidents", "rejected")}


def test_the_whole_job_types_each_line_once(spark, monkeypatch):
    work, typed = scratch_path(spark, "typed-once"), []
    land(make_feed(seed=6, n_files=4), f"{work}/landing")
    for module in (on_time, streams):
        typing = module.with_typed_fields
        monkeypatch.setattr(module, "with_typed_fields", lambda lines, typing=typing: typed.append(1) or typing(lines))
    streams.run_telematics_feed_stream(feed_line_stream(spark, f"{work}/landing"), work, f"{work}/out")
    assert len(typed) == 1


def test_files_of_a_micro_batch_are_looked_up_in_few_tasks(spark):
    work = scratch_path(spark, "many-files")
    n_files = 4 * spark.sparkContext.defaultParallelism + 40
    spark.createDataFrame([(f"{n},1,95,0,1,0,53,9",) for n in range(n_files)], "line string").repartition(n_files).write.option("maxRecordsPerFile", 1).text(f"{work}/landing")
    query = write_on_time_reports(feed_text_stream(spark, f"{work}/landing"), f"{work}/on_time", 600)
    assert spark.read.parquet(f"{work}/on_time/lines/0").count() == n_files
    log = spark.sparkContext.statusTracker()
    stages = [log.getStageInfo(stage) for job in log.getJobIdsForGroup(str(query.runId)) for stage in log.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 4 * spark.sparkContext.defaultParallelism


def test_a_zero_lateness_allowance_is_rejected(spark):
    with pytest.raises(ValueError):
        write_on_time_reports(None, "unused", 0)


def test_read_feed_text_keeps_every_line(spark):
    folder = scratch_path(spark, "text")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    # Made-up feed files: CRLF ends, blank lines, a header, text in several scripts.
    contents = {
        "a/x=1/one.csv": "1,2,3,4,5,6,7,8\r\n\r\nTime,VID,Spd,XWay,Lane,Dir,Seg,Pos\r\n",
        "a/x=2/two plus+sign.csv": "héllo, wörld\n\n9,9,9,9,9,9,9,9\nlast line without end",
        "b/empty.csv": "",
    }
    for name, text in contents.items():
        path = os.path.join(local, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    got = Counter((r["file_name"], r["line_no"], r["line"]) for r in read_feed_text(spark, folder).collect())
    want = Counter()
    for name, text in contents.items():
        pieces = text.split("\n")
        if pieces and pieces[-1] == "":
            pieces = pieces[:-1]
        for no, piece in enumerate(pieces, start=1):
            want[(name, no, piece[:-1] if piece.endswith("\r") else piece)] += 1
    assert got == want


def test_lateness_sends_files_not_lines_to_every_task(spark):
    folder = scratch_path(spark, "few-lines")
    land(make_feed(), folder)
    plan = on_time_reports(spark.read.parquet(folder), None, 600)._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    sent = plan.split("BroadcastExchange")
    assert all("file_max" in part for part in sent[1:])
