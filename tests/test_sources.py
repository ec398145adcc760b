"""File sources and sinks: raw JSON and CSV forms read back as the tables."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import results_views
from touchline.sources import files, tables
from touchline.streaming import ingest


def _poll_document(row) -> dict:
    return {
        "get": row.get,
        "parameters": row.parameters.asDict(),
        "errors": row.errors,
        "results": row.results,
        "paging": row.paging.asDict(),
        "response": [
            {"team": s.team.asDict(), "statistics": [e.asDict() for e in s.statistics]} for s in row.response
        ],
    }


def test_poll_files_read_back_with_keys_from_the_path(spark, small_root):
    polls = tables.polls(spark, small_root)
    latest = polls.orderBy("path").limit(40).collect()
    root = tempfile.mkdtemp(prefix="touchline-polls-")
    for row in latest:
        path = os.path.join(root, row.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(json.dumps(_poll_document(row)))
    back = files.poll_keys(files.read_poll_files(spark, f"{root}/polls/fixture_*/match_minute_*.json"))
    got = {(r.fixture_id, r.minute): (len(r.response), r.errors) for r in back.collect()}
    want = {
        (int(r.path.split("fixture_")[1].split("/")[0]), int(r.path.split("match_minute_")[1].split(".")[0])): (
            len(r.response),
            r.errors,
        )
        for r in latest
    }
    assert got == want


def test_catalog_files_read_back(spark, small_root):
    pages = tables.catalog_pages(spark, small_root).collect()
    root = tempfile.mkdtemp(prefix="touchline-catalog-")
    for page in pages:
        doc = {k: (page[k].asDict(recursive=True) if hasattr(page[k], "asDict") else page[k])
               for k in ("get", "parameters", "errors", "results", "paging")}
        doc["response"] = [e.asDict(recursive=True) for e in page.response]
        with open(os.path.join(root, os.path.basename(page.path)), "w", encoding="utf-8") as f:
            json.dump(doc, f, indent=2)
    back = files.read_catalog_files(spark, f"{root}/*.json")
    assert back.select(F.sum(F.size("response"))).first()[0] == sum(len(p.response) for p in pages)


def test_results_csv_round_trip_keeps_text_exactly(spark, odd_root):
    results = tables.results(spark, odd_root)
    out = tempfile.mkdtemp(prefix="touchline-csv-") + "/results"
    files.write_results_csv(results, out)
    back = files.read_results_csv(spark, out)
    # An empty text field is written as an empty field and reads back as null.
    expected = results.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
          for c, t in results.dtypes]
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_master_reads_existing_rows_plus_ingested_ones(spark, small_root):
    out = tempfile.mkdtemp(prefix="touchline-master-")
    appended = ingest.run_ingest_results(spark, small_root, out)
    master = ingest.read_master(spark, tables.table_path(small_root, "match_results"), f"{out}/master")
    assert master.count() == tables.results(spark, small_root).count() + appended.count()
    assert master.columns == schemas.RESULT_COLUMNS
    assert results_views.total_goals(master).count() >= results_views.total_goals(tables.results(spark, small_root)).count()
