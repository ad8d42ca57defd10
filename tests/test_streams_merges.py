"""Streams restarted between arrivals, incremental merges and graph groups."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carrierlake.operators import ledger as L
from carrierlake.operators import registry as R
from carrierlake.operators import search as S
from carrierlake.plans import merges
from carrierlake.sources.tables import raw_ledger_lines, raw_registry, raw_search_log
from carrierlake.streaming import jobs as J


def _arrive(src: str, folder: str, parts: int, upto: int) -> None:
    """Copy the first ``upto`` of ``parts`` slices of a table into ``folder``,
    one file per slice, as if they landed one after another."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            pq.write_table(table.slice(i * step, step), target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_search_streams_survive_restart(spark, sf0001, tmp_path):
    src = os.path.join(sf0001, "search_log.parquet")
    inbox = str(tmp_path / "inbox")
    out, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    aout, ackpt = str(tmp_path / "answers"), str(tmp_path / "ackpt")
    registry = R.stored_registry(raw_registry(spark, sf0001))
    _arrive(src, inbox, 3, 2)
    J.search_counts_stream(J.table_stream(spark, inbox), out, ckpt)
    J.search_answers_stream(J.table_stream(spark, inbox), registry, aout, ackpt)
    _arrive(src, inbox, 3, 3)
    counts = J.search_counts_stream(J.table_stream(spark, inbox), out, ckpt)
    answers = J.search_answers_stream(J.table_stream(spark, inbox), registry, aout, ackpt)
    log = raw_search_log(spark, sf0001).dropDuplicates(["request_id"])
    want = (log.groupBy(F.window("ts", "10 minutes").start.alias("window_start"), "client")
            .agg(F.count("*").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions")))
    assert _as_set(counts) == _as_set(want)
    hits = S.batch_search(log.select("term"), registry)
    want = log.select("request_id", "term").join(hits, "term").select("request_id", "rank",
                                                                      "entity_id")
    assert _as_set(answers) == _as_set(want)
    assert answers.count() == want.count()


def test_page_stream_links_once(spark, sf0001, tmp_path):
    from carrierlake.operators import links as K
    src = os.path.join(sf0001, "portal_pages.parquet")
    inbox = str(tmp_path / "inbox")
    out, ckpt = str(tmp_path / "links"), str(tmp_path / "ckpt")
    _arrive(src, inbox, 2, 1)
    J.page_links_stream(J.table_stream(spark, inbox), out, ckpt)
    _arrive(src, inbox, 2, 2)
    got = J.page_links_stream(J.table_stream(spark, inbox), out, ckpt)
    pages = spark.read.parquet(src)
    want = K.resolve_links(K.link_filter(K.html_links(pages))).select(
        "page_id", "pos", "abs_url", "file_name")
    assert got.count() == want.count() and _as_set(got) == _as_set(want)


def test_archive_stream_equals_batch_load(spark, sf0001, tmp_path):
    from carrierlake.sources.archives import archive_ledger_lines
    src = os.path.join(sf0001, "ledger_archives.parquet")
    inbox = str(tmp_path / "inbox")
    wh, ckpt = str(tmp_path / "wh"), str(tmp_path / "ckpt")
    registered = R.registry_ids(raw_registry(spark, sf0001))
    _arrive(src, inbox, 4, 2)
    J.archive_ingest_stream(J.table_stream(spark, inbox), registered, wh, ckpt)
    _arrive(src, inbox, 4, 4)
    got = J.archive_ingest_stream(J.table_stream(spark, inbox), registered, wh, ckpt)
    arch = spark.read.parquet(src)
    arch = arch.filter(F.regexp_extract("path", r"([^/]*)$", 1).rlike(r"^[1-4]T[0-9]{4}.*\.zip$"))
    want = L.ledger_rows(archive_ledger_lines(arch), registered)
    # Ids follow the order of arrival here.
    assert _as_set(got.drop("id")) == _as_set(want.drop("id"))
    assert got.select("id").distinct().count() == got.count() == want.count()
    assert os.listdir(os.path.join(wh, "archive_errors"))


def test_registry_history_incremental_equals_batch(spark, sf001, tmp_path):
    raw = raw_registry(spark, sf001)
    history, skipped = merges.registry_history_job(raw, str(tmp_path / "wh"))
    out = history.select("entity_id", "valid_from", "valid_to", "is_current", "legal_name",
                         "tax_id", "city", "phone")
    assert _as_set(out) == _as_set(R.registry_history(raw))
    again, _ = merges.registry_history_job(raw, str(tmp_path / "wh"))
    assert _as_set(again) == _as_set(history)


def test_restatement_merge_resumes(spark, sf001, tmp_path):
    lines = raw_ledger_lines(spark, sf001)
    registered = R.registry_ids(raw_registry(spark, sf001))
    one = merges.restatement_job(lines, registered, str(tmp_path / "one"))
    merges.restatement_job(lines, registered, str(tmp_path / "two"), until="2024-06-01 00:00:00")
    two = merges.restatement_job(lines, registered, str(tmp_path / "two"))
    assert _as_set(one.drop("id")) == _as_set(two.drop("id"))
    assert two.select("id").distinct().count() == one.count() == two.count()
    again = merges.restatement_job(lines, registered, str(tmp_path / "two"))
    assert _as_set(again) == _as_set(two)
    rejected = {r.file_name for r in L.deliveries(lines)
                .filter("status = 'rejected'").collect()}
    loaded = L.ledger_rows(lines, registered)
    assert (_as_set(one.filter(~F.col("file_name").isin(*rejected)))
            == _as_set(loaded.filter(~F.col("file_name").isin(*rejected))))


def test_company_groups_equal_union_find(spark, sf001):
    raw = raw_registry(spark, sf001)
    rows = raw.select(R.clean_field("entity_id").alias("e"), R.clean_field("tax_id").alias("t"),
                      F.lower(R.clean_field("legal_name")).alias("n")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if not r.e:
            continue
        find(r.e)
        keys = []
        if len(r.t) == 14 and r.t.isdigit():
            keys.append("t:" + r.t[:8])
        if r.n:
            keys.append("n:" + r.n)
        for k in keys:
            a, b = find(r.e), find(k)
            if a != b:
                parent[a] = b
    members = {}
    for r in rows:
        if r.e:
            members.setdefault(find(r.e), set()).add(r.e)
    want = {(e, min(g), len(g)) for g in members.values() for e in g}
    assert _as_set(R.company_groups(raw)) == want


def test_company_groups_collapse_long_chains(spark):
    from rows import registry
    # Made-up operators forming one chain: 2k and 2k+1 share a name, 2k+1 and
    # 2k+2 share a tax-id root.
    rows = [(f"{i:04d}", f"{(i + 1) // 2:08d}000100", f"N{i // 2}") for i in range(64)]
    groups = R.company_groups(registry(spark, rows)).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {("0000", 64)}


def test_table_of_part_files_streams_like_one_file(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/search_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/search_log.parquet")
    got = J.search_counts_stream(J.table_stream(spark, str(tmp_path), "search_log"), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    want = J.search_counts_stream(J.table_stream(spark, sf0001, "search_log"), f"{tmp_path}/out1", f"{tmp_path}/ckpt1")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _requests(spark, n: int):
    """Made-up search requests, one per second."""
    return spark.range(n).selectExpr("id AS request_id", "timestamp_ntz'2025-02-01' + make_dt_interval(0, 0, 0, id) AS ts",
                                     "id % 7 AS session_id", "'123' AS term", "'web' AS client")


def test_waiting_small_files_share_a_batch(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    _requests(spark, 60).repartition(3).write.parquet(inbox)
    for out, size, batches in (("all", J.BATCH_BYTES, 1), ("each", 1, 3)):
        log = J.table_stream(spark, inbox, batch_bytes=size)
        counts = J.search_counts_stream(log, f"{tmp_path}/{out}", f"{tmp_path}/{out}-ckpt")
        assert len(list(tmp_path.glob(f"{out}/rows/batch_id=*"))) == batches
        assert [(r.n_requests, r.n_sessions) for r in counts.collect()] == [(60, 7)]


def test_keys_of_earlier_requests_are_not_broadcast(spark, tmp_path, capsys):
    requests = _requests(spark, 20)
    J.new_requests(requests, 0, f"{tmp_path}/seen")
    again = J.new_requests(requests, 1, f"{tmp_path}/seen")
    again.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert again.isEmpty()


def test_a_job_gets_the_new_requests_computed_once(spark, tmp_path):
    # Made-up requests, one logged twice; the second batch repeats one of the first.
    def batch(*rows):
        return spark.createDataFrame(rows, "request_id bigint, term string").selectExpr(
            "request_id", "timestamp_ntz'2025-01-01' AS ts", "term")

    kept = []
    write = J._batch_folder_writer(str(tmp_path), lambda requests: kept.append(requests.is_cached) or requests.union(requests))
    write(batch((1, "123"), (1, "123"), (2, None)), 0)
    write(batch((2, None), (3, "")), 1)
    rows = spark.read.parquet(f"{tmp_path}/rows").select("request_id", "term").collect()
    assert sorted(r.request_id for r in rows) == [1, 1, 2, 2, 3, 3] and kept == [True, True]
