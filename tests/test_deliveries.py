"""What jobs write besides the rows they return."""

from __future__ import annotations

import json
import os

from arari.plans import jobs


def _written(spark, monkeypatch, scratch, job, folder):
    monkeypatch.setattr(jobs, "new_run_dir", lambda _, name: os.path.join(scratch, name))
    return job(spark, folder), os.path.join(scratch, job.__name__)


def test_digest_is_written_as_one_json_document(spark, data_root, monkeypatch, scratch):
    row, out = _written(spark, monkeypatch, scratch, jobs.period_digest, os.path.join(data_root, "sf0.001"))
    documents = [json.loads(r.value) for r in spark.read.text(f"{out}/document").collect()]
    row = row.first()
    assert len(documents) == 1
    assert documents[0]["company_label"] == row.company_label
    assert [x["target_date"] for x in documents[0]["latest"]] == [f"2024-12-{d}" for d in range(22, 32)]


def test_lookup_reports_keys_without_a_row(spark, data_root, monkeypatch, scratch):
    hits, out = _written(spark, monkeypatch, scratch, jobs.lookup_rows, os.path.join(data_root, "sf0.001"))
    found = {r.icol for r in hits.select("icol").distinct().collect()}
    missing = [r[0] for r in spark.read.parquet(f"{out}/unmatched").collect()]
    assert found and sorted(missing) == sorted(set(range(1, 10_000)) - found)
