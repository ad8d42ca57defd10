"""Tables that whole jobs leave in their warehouse and output folders."""

from __future__ import annotations

import glob
import json
import os

from carrierlake.plans import loading, search_reports


def test_ledger_job_records_unreadable_archives(spark, sf0001, tmp_path):
    loading.ledger_etl_job(spark, sf0001, str(tmp_path)).collect()
    stored = {(r.path, r.error) for r in spark.read.parquet(f"{tmp_path}/unreadable_archives").collect()}
    expanded = loading.zip_expand(spark, sf0001).where("error IS NOT NULL").select("path", "error")
    assert stored == {tuple(r) for r in expanded.collect()}


def test_search_answers_are_written_with_cards_as_an_array(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(search_reports, "work_dir", lambda spark, name: str(tmp_path))
    answers = {r.request_id: r for r in search_reports.search_service(spark, sf0001).collect()}
    files = [f for f in glob.glob(f"{tmp_path}/answers_jsonl/**", recursive=True)
             if os.path.isfile(f) and os.path.basename(f).startswith("part-")]
    written = [json.loads(line) for f in files for line in open(f, encoding="utf-8")]
    assert len(written) == len(answers)
    assert all(w["cards"] == json.loads(answers[w["request_id"]].response) for w in written)
