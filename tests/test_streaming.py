"""Streams equal their batch forms across micro-batches, stops, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rowcheck import assert_same_rows

from threatlens.operators import live
from threatlens.plans import dashboard as D
from threatlens.schemas import FEED
from threatlens.sources import tables
from threatlens.streaming import live as slive
from threatlens.streaming.snapshots import write_snapshot

NOW = "2027-01-01 00:00:00"


def _split(src: str, dest: Path, parts: int) -> list[Path]:
    """Cut a table into ``parts`` files, keeping its row order (so late rows stay late)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def _run_in_two_goes(tmp_path, sf001, name, start):
    staged = tmp_path / "staged"
    staged.mkdir()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    files = _split(f"{sf001}/{name}.parquet", staged, 5)
    for f in files[:2]:
        f.rename(inbox / f.name)
    start(inbox).awaitTermination()
    for f in files[2:]:
        f.rename(inbox / f.name)
    start(inbox).awaitTermination()


def test_stream_live_kpis_equals_batch(spark, sf001, tmp_path):
    out, ck = str(tmp_path / "kpis"), str(tmp_path / "ck")
    _run_in_two_goes(tmp_path, sf001, "feed_events", lambda d: slive.stream_live_kpis(_stream(spark, d, FEED), out, ck))
    assert_same_rows(slive.current_live_kpis(spark, out), sf001, D.LIVE_KPIS_SQL)


def test_stream_latest_events_equals_batch(spark, sf001, tmp_path):
    out, ck = str(tmp_path / "latest"), str(tmp_path / "ck")
    _run_in_two_goes(
        tmp_path, sf001, "feed_events", lambda d: slive.stream_latest_events(_stream(spark, d, FEED), out, ck)
    )
    assert_same_rows(slive.current_latest_events(spark, out), sf001, D.LATEST_EVENTS_SQL, ordered=True)


def test_replayed_snapshot_is_unchanged(spark, sf001, tmp_path):
    out = str(tmp_path / "latest")
    feed = tables.feed_events(spark, sf001)
    write_snapshot(live.newest_rows(feed), out, 0)
    before = [tuple(r) for r in slive.current_latest_events(spark, out).collect()]
    write_snapshot(live.newest_rows(feed), out, 0)
    assert [tuple(r) for r in slive.current_latest_events(spark, out).collect()] == before


@pytest.mark.parametrize("n", [0])
def test_empty_stream_has_no_snapshot(spark, tmp_path, n):
    assert slive.current_live_kpis(spark, str(tmp_path / "none")).count() == n


@pytest.mark.parametrize("seed,parts", [(1, 3), (7, 6)])
def test_merging_batch_top_k_equals_global_top_k(spark, sf001, seed, parts):
    from pyspark.sql import functions as F

    feed = tables.feed_events(spark, sf001).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    kept = None
    for p in range(parts):
        batch = live.newest_rows(feed.where(F.col("_part") == p))
        kept = batch if kept is None else live.newest_rows(batch.unionByName(kept))
    merged = [tuple(r) for r in live.format_latest(kept).collect()]
    direct = [tuple(r) for r in live.latest_events(feed.drop("_part")).collect()]
    assert merged == direct
