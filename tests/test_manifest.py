"""Date checks, slash normalisation and request validation."""
import pytest

from fleetlake.functions import dumps as D
from fleetlake.plans import manifest as M


@pytest.mark.parametrize("bad", [12, "2020-01", "2020-13-45", " 2024-03-05", "20240305", "2024-02-30"])
def test_bad_dates_are_errors(bad):
    with pytest.raises(ValueError):
        D.validate_date(bad)


def test_good_dates():
    import datetime as dt
    assert D.validate_date("2024-02-29") == "2024-02-29"
    assert D.validate_date(dt.date(2024, 3, 5)) == "2024-03-05"
    assert D.date_range("2024-02-28", "2024-03-01") == ["2024-02-28", "2024-02-29", "2024-03-01"]


def test_urls_normalise_one_slash():
    assert D.dump_url("https://x/dumps/", "/csv/VehiclePosition/", "2024-03-05-07") == \
        "https://x/dumps/csv/VehiclePosition/2024-03-05-07.csv"
    assert len(D.hourly_urls("r", "p", "2024-03-05")) == 24


def test_request_validation_reasons(spark):
    # Made-up requests covering every reason.
    rows = [(1, "2024-03-05", "a,b", "x,y"), (2, " 2024-03-05", "a", "x"), (3, "2024-13-45", "a", "x"),
            (4, "2024-03-05", "a,b", "x"), (5, "2024-03", "a", "x"), (6, "2024-03-05", "a,", "x,y")]
    df = spark.createDataFrame(rows, "request_id long, requested_date string, blob_prefixes string, "
                                     "result_prefixes string")
    got = {r.request_id: (r.valid, r.reason) for r in M.request_validation(df).collect()}
    assert got == {1: (True, None), 2: (False, "bad_date_format"), 3: (False, "bad_date"),
                   4: (False, "prefix_count_mismatch"), 5: (False, "bad_date_format"), 6: (True, None)}


def test_manifest_pairs_feeds_by_position(spark):
    rows = [(1, "2024-03-05", "https://x/d/", "/t/", "/csv/A/,csv/B", "a,b"),
            (2, "2024-03-05", "https://x/d", "/t", "csv/A", "a,b")]
    df = spark.createDataFrame(rows, "request_id long, requested_date string, storage_url string, "
                                     "target_dir string, blob_prefixes string, result_prefixes string")
    m = M.multi_feed_manifest(df)
    assert m.where("request_id = 2").count() == 0
    r = m.where("request_id = 1 AND result_prefix = 'a' AND date_hour_str = '2024-03-05-07'").first()
    assert r.full_url == "https://x/d/csv/A/2024-03-05-07.csv"
    assert r.local_path == "/t/a_2024-03-05-07.csv"
    assert m.count() == 48
    assert M.hourly_manifest(df).count() == 48


def test_requests_sharing_a_target_write_one_group_folder(spark, scratch):
    import glob
    from conftest import data_folder
    from fleetlake.plans import requests as R
    folder = data_folder("sf0.01")
    reqs = spark.read.parquet(f"{folder}/extract_requests.parquet")
    R.run_requests(reqs, spark.read.parquet(f"{folder}/hfp_events.parquet"),
                   spark.read.parquet(f"{folder}/source_blobs.parquet"), f"{scratch}/out").collect()
    targets = {p.rsplit("/", 1)[1] for p in glob.glob(f"{scratch}/out/p_target_dir=*")}
    assert len(targets) == len({t.rstrip("/") for t in
                                (r[0] for r in reqs.select("target_dir").distinct().collect())})
