"""Streaming jobs: results equal the batch answer whatever the batch split,
and a stop/restart from the checkpoint neither loses nor repeats anything."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from citeweave.plans import signatures
from citeweave.plans.works import current_works, read_works
from citeweave.functions.ids import bare_id
from citeweave.streaming import jobs


def split_into_files(src: str, dest: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Write slices of a table as separate files, newest rows first then the rest, so that late older
    versions arrive in later files."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(dest, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def run_twice(spark, run, table_file, scratch, parts=6):
    """Deliver the first half of the files, stop, deliver the rest, restart, then restart with nothing new."""
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    split_into_files(table_file, src, parts, 0, parts // 2)
    run(src, out, ckpt).awaitTermination()
    split_into_files(table_file, src, parts, parts // 2, parts)
    run(src, out, ckpt).awaitTermination()
    run(src, out, ckpt).awaitTermination()
    return out


def test_works_latest_with_restart(spark, folder, scratch_dir):
    def run(src, out, ckpt):
        return jobs.run_works_latest(spark, src, out, ckpt, max_files_per_trigger=1)

    out = run_twice(spark, run, os.path.join(folder, "works.parquet"), scratch_dir)
    got = {r.work_id: r for r in jobs.current_works_table(spark, out).collect()}
    want = {
        r.work_id: r
        for r in current_works(read_works(spark, folder)).select(bare_id("id").alias("work_id"), "updated_date").collect()
    }
    assert set(got) == set(want)
    assert all(got[k].updated_date == want[k].updated_date for k in want)


def test_daily_updates_with_restart(spark, folder, scratch_dir):
    def run(src, out, ckpt):
        return jobs.run_daily_work_updates(spark, src, out, ckpt, max_files_per_trigger=2)

    out = run_twice(spark, run, os.path.join(folder, "works.parquet"), scratch_dir)
    got = {r.day: (r.versions, r.works) for r in jobs.daily_work_updates_table(spark, out).collect()}
    rows = pq.read_table(os.path.join(folder, "works.parquet"), columns=["id", "updated_date"]).to_pylist()
    versions = {(r["id"], r["updated_date"]) for r in rows}
    want = {}
    for wid, ts in versions:
        v, w = want.setdefault(ts.date(), (set(), set()))
        v.add((wid, ts))
        w.add(wid)
    assert got == {d: (len(v), len(w)) for d, (v, w) in want.items()}


def test_topic_link_counts_with_restart(spark, folder, scratch_dir):
    def run(src, out, ckpt):
        return jobs.run_topic_link_counts(spark, src, out, ckpt, max_files_per_trigger=1)

    out = run_twice(spark, run, os.path.join(folder, "paper_topics.parquet"), scratch_dir)
    got = {r.field_of_study_id: (r.papers, r.zero_links) for r in jobs.topic_link_counts_table(spark, out).collect()}
    rows = pq.read_table(os.path.join(folder, "paper_topics.parquet")).to_pylist()
    papers, zeros = {}, {}
    for r in rows:
        papers.setdefault(r["field_of_study_id"], set()).add(r["paper_id"])
        if r["score"] == 0:
            zeros.setdefault(r["field_of_study_id"], set()).add(r["paper_id"])
    assert got == {k: (len(v), len(zeros.get(k, ()))) for k, v in papers.items()}


def test_signature_stream_with_restart(spark, folder, scratch_dir):
    def run(src, out, ckpt):
        return jobs.run_openalex_signatures(spark, src, out, ckpt, max_files_per_trigger=1)

    out = run_twice(spark, run, os.path.join(folder, "works.parquet"), scratch_dir)
    got = spark.read.parquet(out)
    keys = [(r.work_id, r.author_position_index, r.version_time) for r in got.collect()]
    assert len(keys) == len(set(keys))
    from pyspark.sql import functions as F

    versions = read_works(spark, folder).dropDuplicates(["id", "updated_date"]).withColumn("version_time", F.col("updated_date"))
    want = signatures.works_signature_rows(versions, extra=("version_time",))
    assert set(keys) == {(r.work_id, r.author_position_index, r.version_time) for r in want.collect()}


def test_empty_source_gives_empty_tables(spark, scratch_dir):
    src, out, ckpt = (os.path.join(scratch_dir, d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    jobs.run_topic_link_counts(spark, src, out, ckpt).awaitTermination()
    assert jobs.topic_link_counts_table(spark, out).count() == 0
    assert jobs.current_works_table(spark, out + "-none").count() == 0


def test_table_folder_streams(spark, medium_dir):
    assert jobs.stream_topic_link_counts(spark, medium_dir).count() > 0


def test_replayed_batch_counts_once(spark, medium_dir, scratch_dir):
    """A batch written again after a failure leaves the counts as they were."""
    out = os.path.join(scratch_dir, "links")
    links = spark.read.schema(jobs.TOPIC_LINK_SCHEMA).parquet(os.path.join(medium_dir, "paper_topics.parquet"))
    write = jobs._batch_writer(out, jobs._distinct_links)
    write(links, 0)
    once = sorted(jobs.topic_link_counts_table(spark, out).collect())
    write(links, 0)
    assert sorted(jobs.topic_link_counts_table(spark, out).collect()) == once
