"""Streaming jobs resumed from their checkpoint give the one-shot result.

Each stream's input is split into an early and a late file. The job runs
over the early file, the late file lands, and the job resumes from its
checkpoint; nothing may be lost or repeated.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from touchline.streaming import ingest, live, polls


def _split(src_root: str, name: str, early) -> str:
    """A fresh folder holding ``name`` split into an early and a late file."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    mask = early(table)
    root = tempfile.mkdtemp(prefix="touchline-restart-")
    pq.write_table(table.filter(mask), os.path.join(root, f"{name}.parquet"))
    return root, table.filter(pc.invert(mask))


def _first_half_by_offset(table):
    offsets = table.column("offset")
    return pc.less(offsets, pc.max(offsets).as_py() // 2)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _resume(spark, run, name, small_root, split, extra_tables=()):
    root, late = _split(small_root, name, split)
    for other in extra_tables:
        pq.write_table(pq.read_table(os.path.join(small_root, f"{other}.parquet")), os.path.join(root, f"{other}.parquet"))
    out = tempfile.mkdtemp(prefix="touchline-restart-out-")
    first = run(spark, root, out).count()
    pq.write_table(late, os.path.join(root, f"{name}-late.parquet"))
    resumed = run(spark, root, out)
    assert first <= resumed.count()
    return resumed


@pytest.mark.parametrize(
    "run",
    [live.run_live_match_totals, live.run_hopping_totals, live.run_sequence_events, live.run_late_message_audit],
    ids=lambda f: f.__name__,
)
def test_statistics_stream_resumes(spark, small_root, run):
    resumed = _resume(spark, run, "stat_messages", small_root, _first_half_by_offset)
    _same(resumed, run(spark, small_root, tempfile.mkdtemp(prefix="touchline-once-")))


def test_ingestion_resumes_without_loss_or_repeats(spark, small_root):
    run = ingest.run_ingest_results
    resumed = _resume(spark, run, "result_messages", small_root, _first_half_by_offset)
    _same(resumed, run(spark, small_root, tempfile.mkdtemp(prefix="touchline-once-")))


def test_live_goals_resume(spark, small_root):
    run = ingest.run_live_total_goals
    resumed = _resume(spark, run, "result_messages", small_root, _first_half_by_offset, ["match_results"])
    _same(resumed, run(spark, small_root, tempfile.mkdtemp(prefix="touchline-once-")))


def test_polls_merge_later_versions(spark, small_root):
    def early(table):
        modified = table.column("modified")
        cut = pc.min_max(modified)
        middle = cut["min"].value + (cut["max"].value - cut["min"].value) // 2
        return pc.less(pc.cast(modified, "int64"), middle)

    run = polls.run_stream_polls_to_deltas
    resumed = _resume(spark, run, "stat_polls", small_root, early)
    _same(resumed, run(spark, small_root, tempfile.mkdtemp(prefix="touchline-once-")))


def test_compacted_changelog_reads_the_same_rows(spark, small_root):
    from touchline.streaming import sinks

    root, late = _split(small_root, "stat_messages", _first_half_by_offset)
    out = tempfile.mkdtemp(prefix="touchline-compact-")
    live.run_live_match_state(spark, root, out)
    keys = ["fixture_id"]
    before = sinks.read_current(spark, f"{out}/changes", keys)
    assert sinks.compact(spark, f"{out}/changes", keys) >= 0
    _same(sinks.read_current(spark, f"{out}/changes", keys), before)
    pq.write_table(late, os.path.join(root, "stat_messages-late.parquet"))
    resumed = live.run_live_match_state(spark, root, out)
    _same(resumed, live.run_live_match_state(spark, small_root, tempfile.mkdtemp(prefix="touchline-once-")))
