"""Streaming jobs: a restart after everything is consumed adds nothing."""
import glob

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from fleetlake import jobs
from fleetlake.streaming import jobs as S


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_route_counts_restart_and_equal_batch(spark, scratch):
    folder = data_folder("odd")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = _rows(S.streaming_route_counts(spark, folder, out, ck))
    again = _rows(S.streaming_route_counts(spark, folder, out, ck))
    assert first == again and len(first) > 0


def test_latest_position_is_order_free(spark):
    from fleetlake.operators import latest as L
    events = spark.read.parquet(f"{data_folder('odd')}/hfp_events.parquet")
    a, b = events.randomSplit([0.5, 0.5], seed=7)
    ab = L.merge_latest(L.merge_latest(None, a), b)
    ba = L.merge_latest(L.merge_latest(None, b), a)
    twice = L.merge_latest(ab, b)
    whole = L.latest_vehicle_position(events)
    assert _rows(L.present_latest(ab)) == _rows(L.present_latest(ba)) == _rows(whole)
    assert _rows(L.present_latest(twice)) == _rows(whole)


def test_archive_ingest_restart_copies_nothing(spark, scratch):
    folder = data_folder("sf0.001")
    adir = jobs.archive_dir(spark, folder)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = _rows(S.streaming_archive_ingest(spark, folder, adir, out, ck))
    again = _rows(S.streaming_archive_ingest(spark, folder, adir, out, ck))
    assert first == again
    copied = {r[0]: r[1] for r in spark.read.text(f"{out}/copies").groupBy("csv_name").count().collect()}
    log = spark.read.parquet(f"{out}/log")
    assert copied == {r.csv_name: r.n_lines for r in log.where("n_lines > 0").collect()}
    sizes = spark.read.parquet(f"{folder}/source_blobs.parquet").select("blob_url", "size_bytes")
    assert log.join(sizes, "blob_url").where("size_bytes > 0 and n_lines = 0").count() == 0


def test_dumps_listed_before_their_lines_are_copied_later(spark, scratch):
    source, folder = data_folder("sf0.001"), f"{scratch}/in"
    adir = jobs.archive_dir(spark, source)
    for name in ("source_blobs", "archive_files"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    tables = {n: spark.read.parquet(f"{source}/{n}.parquet") for n in ("dump_lines", "hfp_events")}
    for name, table in tables.items():
        table.limit(0).write.parquet(f"{folder}/{name}.parquet")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    with pytest.warns(UserWarning, match="stay pending"):
        early = _rows(S.streaming_archive_ingest(spark, folder, adir, out, ck))
    for name, table in tables.items():
        table.write.mode("append").parquet(f"{folder}/{name}.parquet")
    late = _rows(S.streaming_archive_ingest(spark, folder, adir, out, ck))
    assert len(early) < len(late)
    assert late == _rows(S.streaming_archive_ingest(spark, source, adir, f"{scratch}/out2", f"{scratch}/ck2"))
    assert late == _rows(S.streaming_archive_ingest(spark, folder, adir, out, ck))


def _copied_tables(spark, source, folder, **changed):
    """The tables of the archive jobs below ``folder``, with some of them changed."""
    for name in ("source_blobs", "archive_files", "dump_lines", "hfp_events"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changed.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")


def test_dumps_of_every_region_are_copied(spark, scratch):
    source, folder = data_folder("sf0.001"), f"{scratch}/in"
    other = "https://other.example.net/d/"
    root = spark.read.parquet(f"{source}/source_blobs.parquet").first().storage_url

    def moved(*columns):
        return lambda t: t.union(t.select(*[F.replace(c, F.lit(root), F.lit(other)).alias(c) if c in columns else F.col(c)
                                            for c in t.columns]))

    _copied_tables(spark, source, folder, source_blobs=moved("blob_url", "storage_url"), dump_lines=moved("source_file"),
                   hfp_events=moved("source_file"))
    adir = jobs.archive_dir(spark, source)
    one = S.streaming_archive_ingest(spark, source, adir, f"{scratch}/out1", f"{scratch}/ck1").collect()
    both = S.streaming_archive_ingest(spark, folder, adir, f"{scratch}/out2", f"{scratch}/ck2").collect()
    want = {(r.csv_name, r.blob_url) for r in one} | {(r.csv_name, r.blob_url.replace(root, other)) for r in one}
    assert len(both) == 2 * len(one) and {tuple(r) for r in both} == want


def test_repair_reports_dumps_without_lines_once(spark, scratch):
    folder = f"{scratch}/in"
    _copied_tables(spark, data_folder("sf0.01"), folder, dump_lines=lambda t: t.limit(0), hfp_events=lambda t: t.limit(0))
    with pytest.warns(UserWarning, match="no lines"):
        first = jobs.archive_repair(spark, folder, copy_dir=f"{scratch}/copies").collect()
    assert first and all(r.n_lines == 0 for r in first)
    assert jobs.archive_repair(spark, folder, copy_dir=f"{scratch}/copies").count() == 0


def test_parse_problems_stream_equals_batch(spark, scratch):
    folder = data_folder("odd")
    got = _rows(S.streaming_parse_problems(spark, folder, f"{scratch}/out", f"{scratch}/ck"))
    assert got == _rows(jobs.parse_problems(spark, folder))


def test_daily_extract_writes_counts_beside_groups(spark):
    from fleetlake import storage
    folder = data_folder("sf0.01")
    rows = jobs.daily_extract(spark, folder)
    out = max(glob.glob(f"{storage.shared_dir(spark).replace('file:', '')}/fleetlake/daily_extract-*"),
              key=lambda p: __import__("os").path.getmtime(p))
    counts = spark.read.parquet(f"{out}/_counts")
    assert counts.count() == 48
    assert counts.agg(F.sum("rows_kept")).first()[0] == rows.count()


def test_running_counts_update_with_late_dumps(spark, scratch):
    from compare import duck, diff
    events = spark.read.parquet(f"{data_folder('odd')}/hfp_events.parquet")
    date = F.regexp_extract("source_file", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})-[0-9]{2}\.csv$", 1)
    table = f"{scratch}/tables/hfp_events.parquet"
    events.where(date <= "2024-03-05").write.parquet(table)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    S.streaming_route_counts(spark, f"{scratch}/tables", out, ck).count()
    events.where(date > "2024-03-05").write.mode("append").parquet(table)
    final = S.streaming_route_counts(spark, f"{scratch}/tables", out, ck)
    assert diff(final, duck(data_folder("odd")), jobs.STREAMING_ROUTE_COUNTS_SQL) is None


def test_replayed_batches_change_nothing(spark, scratch):
    from fleetlake import storage
    from fleetlake.operators import latest as L
    events = spark.read.parquet(f"{data_folder('odd')}/hfp_events.parquet")
    a, b = events.randomSplit([0.5, 0.5], seed=3)
    S.write_batch(a.select("uuid"), f"{scratch}/log", 0)
    S.write_batch(a.select("uuid"), f"{scratch}/log", 0)
    assert S.read_batches(spark, f"{scratch}/log", "uuid string").count() == a.count()

    def merge(prev, batch):
        fresh = L.reduce_latest(L.position_candidates(batch))
        return fresh if prev is None else L.reduce_latest(prev.select(*fresh.columns).unionByName(fresh))

    apply = S.upsert_per_batch(f"{scratch}/table", merge)
    apply(a, 0)
    apply(b, 1)
    apply(b, 1)
    apply(a, 0)
    got = L.present_latest(S.read_version(spark, f"{scratch}/table"))
    assert _rows(got) == _rows(L.latest_vehicle_position(events))
    assert storage.committed_attempts(spark, f"{scratch}/table", "v").count() == 2


def test_parse_problems_and_positions_restart_cleanly(spark, scratch):
    folder = data_folder("odd")
    p1 = _rows(S.streaming_parse_problems(spark, folder, f"{scratch}/pp", f"{scratch}/pp-ck"))
    p2 = _rows(S.streaming_parse_problems(spark, folder, f"{scratch}/pp", f"{scratch}/pp-ck"))
    assert p1 == p2 and len(p1) > 0
    l1 = _rows(S.streaming_latest_position(spark, folder, f"{scratch}/lp", f"{scratch}/lp-ck"))
    l2 = _rows(S.streaming_latest_position(spark, folder, f"{scratch}/lp", f"{scratch}/lp-ck"))
    assert l1 == l2 and len(l1) > 0


def test_ingest_warns_about_missing_and_held_hours(spark):
    with pytest.warns(UserWarning) as record:
        jobs.archive_date_range(spark, data_folder("sf0.01"), "2024-03-05", "2024-03-05")
    text = " ".join(str(w.message) for w in record)
    assert "missing at the source" in text and "already held" in text


def test_files_with_old_dates_are_not_skipped(spark, scratch):
    # Made-up rows: a second file, dated ten days before the first, arrives after the first run.
    import os
    import time

    folder, out = f"{scratch}/tables", f"{scratch}/out"
    for n in (1, 2):
        spark.createDataFrame([(n,)], "n int").coalesce(1).write.mode("append").parquet(f"{folder}/things.parquet")
        if n == 2:
            old = time.time() - 10 * 86_400
            for name in set(os.listdir(f"{folder}/things.parquet")) - seen:
                os.utime(f"{folder}/things.parquet/{name}", (old, old))
        seen = set(os.listdir(f"{folder}/things.parquet"))
        query = (S.stream_table(spark, folder, "things").writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start())
        S.run_until_caught_up(query)
    assert sorted(r.n for r in spark.read.parquet(out).collect()) == [1, 2]
