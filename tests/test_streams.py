"""Streaming jobs: the same final rows whether run at once or stopped and restarted."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from staymart.plans import streams
from staymart.session import join_path
from staymart.streaming.daily_counts import DailyCountState, start_daily_counts
from staymart.streaming.ingest import read_ingested, start_review_ingest
from tests.support import assert_same_rows, data_root, duck


def _land_in_parts(spark, root, landing, cuts):
    """Write the reviews as deliveries split at landing-time cut points."""
    reviews = spark.read.parquet(f"{root}/reviews.parquet")
    bounds = [None, *cuts, None]
    paths = []
    for i in range(len(bounds) - 1):
        part = reviews
        if bounds[i] is not None:
            part = part.where(F.col("loaded_at") >= F.lit(bounds[i]).cast("timestamp_ntz"))
        if bounds[i + 1] is not None:
            part = part.where(F.col("loaded_at") < F.lit(bounds[i + 1]).cast("timestamp_ntz"))
        path = join_path(landing, f"reviews_{i:03d}.parquet")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


CUTS = ["2018-01-01 00:00:00", "2024-06-01 00:00:00"]


def test_ingest_survives_restart(spark, tmp_path):
    root = data_root("odd")
    staging = str(tmp_path / "staging")
    landing = tmp_path / "landing"
    landing.mkdir()
    parts = _land_in_parts(spark, root, staging, CUTS)
    target, checkpoint = str(tmp_path / "fact"), str(tmp_path / "ckpt")
    pattern = join_path(str(landing), "reviews*.parquet")
    # first delivery arrives; the stream drains it and stops
    import shutil
    shutil.copytree(parts[0], landing / "reviews_000.parquet")
    start_review_ingest(spark, pattern, target, checkpoint).awaitTermination()
    first = read_ingested(spark, target).count()
    # the rest arrives; a restart with the same checkpoint picks up only the new files
    for p in parts[1:]:
        shutil.copytree(p, landing / p.rsplit("/", 1)[1])
    start_review_ingest(spark, pattern, target, checkpoint).awaitTermination()
    start_review_ingest(spark, pattern, target, checkpoint).awaitTermination()
    assert 0 < first < read_ingested(spark, target).count()
    assert_same_rows(read_ingested(spark, target), duck(root), streams.REVIEW_FACT_STREAM_INGEST_SQL)


def test_daily_counts_survive_restart_and_batch_replay(spark, tmp_path):
    root = data_root("sf0.01")
    parts = _land_in_parts(spark, root, str(tmp_path / "landing"), CUTS)
    pattern = join_path(str(tmp_path / "landing"), "reviews*.parquet")
    state_dir, checkpoint = str(tmp_path / "state"), str(tmp_path / "ckpt")
    start_daily_counts(spark, pattern, state_dir, checkpoint, max_files_per_trigger=1).awaitTermination()
    state = DailyCountState(spark, state_dir)
    assert_same_rows(state.result(), duck(root), streams.STREAM_DAILY_REVIEW_COUNTS_SQL)
    # re-running the last batch (as after a failure before commit) changes nothing
    last = spark.read.parquet(parts[-1])
    state.process(last, 2)
    assert_same_rows(state.result(), duck(root), streams.STREAM_DAILY_REVIEW_COUNTS_SQL)
    # days far behind the newest review were emitted as final
    assert spark.read.parquet(f"{state_dir}/*/*/counts").where("final").count() > 0


DELIVERY = ("listing_id long, date timestamp_ntz, reviewer_name string, comments string, sentiment string, "
            "loaded_at timestamp_ntz")


def test_equal_landing_times_in_two_batches_count_as_in_one(spark, tmp_path):
    at = lambda day: dt.datetime(2026, 6, day)
    # made-up reviews: the second and third land at the same time, in different batches
    rows = [(1, at(1), "a", "x", "positive", at(2)), (1, at(20), "b", "y", "positive", at(21)),
            (1, at(1), "c", "z", "positive", at(21)), (1, at(2), "d", "late", "positive", at(22))]
    frames = [spark.createDataFrame(part, DELIVERY) for part in (rows, rows[:2], rows[2:])]
    one, two = DailyCountState(spark, str(tmp_path / "one")), DailyCountState(spark, str(tmp_path / "two"))
    one.process(frames[0], 0)
    two.process(frames[1], 0)
    two.process(frames[2], 1)
    counts = lambda state: sorted((r.review_day.day, r.reviews) for r in state.result().collect())
    assert counts(one) == counts(two) == [(1, 2), (20, 1)]


def test_a_later_file_with_other_columns_stops_the_stream(spark, tmp_path):
    landing, row = str(tmp_path / "landing"), (1, dt.datetime(2026, 6, 1), "a", "x", "positive", dt.datetime(2026, 6, 2))
    spark.createDataFrame([row], DELIVERY).write.parquet(f"{landing}/reviews_000.parquet")
    # a made-up delivery without two of the columns
    spark.createDataFrame([row], DELIVERY).drop("sentiment", "comments").write.parquet(f"{landing}/reviews_001.parquet")
    query = start_review_ingest(spark, f"{landing}/reviews*.parquet", str(tmp_path / "fact"), str(tmp_path / "ckpt"))
    with pytest.raises(StreamingQueryException, match="do not match the declared schema"):
        query.awaitTermination()
    assert read_ingested(spark, str(tmp_path / "fact")).count() == 0


def test_ingest_refuses_other_columns(spark, tmp_path):
    from staymart.sources.schemas import SchemaMismatch
    landing = str(tmp_path / "landing")
    # a made-up delivery whose listing_id arrives as text
    spark.createDataFrame([("7", dt.datetime(2025, 1, 1), "a", "x", "positive", dt.datetime(2025, 1, 2))],
                          "listing_id string, date timestamp_ntz, reviewer_name string, comments string, "
                          "sentiment string, loaded_at timestamp_ntz").write.parquet(f"{landing}/reviews_000.parquet")
    with pytest.raises(SchemaMismatch):
        start_review_ingest(spark, join_path(landing, "reviews*.parquet"), str(tmp_path / "fact"),
                            str(tmp_path / "ckpt"))
