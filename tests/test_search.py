"""Search: LIKE semantics, per-term limits, cards, JSON and log reports."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from carrierlake.functions.fields import contains_term_col
from carrierlake.operators import registry as R
from carrierlake.operators import search as S
from carrierlake.plans import search_reports as SR
from compare import assert_same_rows
from rows import LOG_SCHEMA, registry


def _registry(spark):
    # Made-up operators.
    return R.stored_registry(registry(spark, [("000001", "11222333000181", "Saúde Alfa S/A"),
                                              ("000002", "00444555000102", "SAUDE ALFA SA"),
                                              ("000003", "77888999000103", "Beta & Cia"),
                                              ("000004", "", "Gama")]))


def _ids(df):
    return [r.entity_id for r in df.orderBy("rank").collect()]


def test_registry_search_terms(spark):
    reg = _registry(spark)
    assert _ids(S.registry_search(reg, "0001")) == ["000001", "000002", "000003"]
    assert _ids(S.registry_search(reg, "4_5")) == ["000002"]
    assert _ids(S.registry_search(reg, "77")) == ["000003"]
    assert _ids(S.registry_search(reg, "")) == ["000001", "000002", "000003", "000004"]
    assert _ids(S.registry_search(reg, "11.222")) == []
    assert _ids(S.registry_search(reg, "Alfa")) == []
    assert _ids(S.registry_search(reg, "0\\1")) == []


def test_batch_search_skips_short_terms(spark):
    reg = _registry(spark)
    terms = spark.createDataFrame([("0001",), ("4_5",), ("77",), ("",), ("11.222",), ("%%%",),
                                   ("1%3",)], "term string")
    got = {(r.term, r.rank, r.entity_id) for r in S.batch_search(terms, reg).collect()}
    assert got == {("0001", 1, "000001"), ("0001", 2, "000002"), ("0001", 3, "000003"),
                   ("4_5", 1, "000002"), ("%%%", 1, "000001"), ("%%%", 2, "000002"),
                   ("%%%", 3, "000003"), ("%%%", 4, "000004"), ("1%3", 1, "000001"),
                   ("1%3", 2, "000003")}


def _like_contains(text, term):
    import re
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term)
    return re.fullmatch(".*" + pattern + ".*", text, re.S | re.I) is not None


def test_batch_search_equals_brute_force(spark):
    # Made-up tax ids and terms with wildcards, backslashes and odd characters.
    rnd = random.Random(7)
    regs = [(f"{i:07d}", "".join(rnd.choice("0123456789") for _ in range(14)), f"N{i}")
            for i in range(80)]
    reg = R.stored_registry(registry(spark, regs))
    alphabet = "0123456789%_\\. "
    terms = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))
                    for _ in range(300)} | {"000", "123", "%1%"})
    tdf = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {(r.term, r.rank, r.entity_id) for r in S.batch_search(tdf, reg, k=10).collect()}
    want = set()
    for t in terms:
        if len(t) < 3:
            continue
        hits = sorted(e for e, tax, _ in regs if _like_contains(tax, t))[:10]
        want |= {(t, i + 1, e) for i, e in enumerate(hits)}
    assert got == want


def test_searches_compare_no_term_with_every_operator(spark):
    terms = spark.createDataFrame([("1%3",), ("123",)], "term string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found in (S.batch_search(terms, _registry(spark)), S.directory_search(terms, _registry(spark))):
            plan = found._jdf.queryExecution().toString()
            assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_directory_search(spark):
    # Made-up operators: more than ten share a city, one has two rows, one is called like a city.
    rows = [(f"{i:03d}", f"{i:014d}", f"Plano {i:02d}", {"city": "São Luís"}) for i in range(12)]
    rows += [("100", "11222333000181", "Saúde Recife", {"city": "Natal"}), ("100", "", "Other name", {"city": "Olinda"}),
             ("101", "", "B", {"city": "Recife"}), ("", "11222333000181", "Recife", {})]
    operators = R.cleaned_registry(registry(spark, rows))
    terms = ["recife", " RECIFE ", "sao luis", "11.222.333/0001", "11.222", "1 1 2", "re", "NA", "olin", "no such", "%%%", "p_ano", "100"]
    log = spark.createDataFrame([(t,) for t in [*terms, "recife", None]], "term string")
    got = {}
    for r in S.directory_search(log, operators).orderBy("term", "rank").collect():
        got.setdefault(r.term, []).append((r.rank, r.entity_id, r.matched_on))
    recife = [(1, "100", "name"), (2, "101", "city")]
    assert got == {
        "recife": recife, " RECIFE ": recife, "sao luis": [(k + 1, f"{k:03d}", "city") for k in range(10)],
        "11.222.333/0001": [(1, "100", "tax_id")], "11.222": [(1, "100", "tax_id")], "1 1 2": [(1, "100", "tax_id")],
        "olin": [(1, "100", "city")]}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_directory_search_matches_sql(spark, data_root, table):
    base = f"{data_root}/{table}"
    assert_same_rows(SR.directory_search(spark, base), base, SR.DIRECTORY_SEARCH_SQL)


def test_result_cards_and_json(spark):
    reg = _registry(spark)
    cards = {r.entity_id: r for r in S.result_cards(reg).collect()}
    assert cards["000001"].tax_id_masked == "11.222.333/0001-81"
    assert cards["000001"].location == "Recife/PE"
    assert cards["000004"].tax_id_masked == ""
    rows = {r.entity_id: r.asDict() for r in reg.collect()}
    for r in S.json_records(reg).collect():
        obj = json.loads(r.json)
        want = {k: (v.isoformat() if isinstance(v, dt.date) else v)
                for k, v in rows[r.entity_id].items()}
        assert obj == want


def _log(spark):
    # Made-up search requests: keystrokes, a retry logged twice and a late row.
    t0 = dt.datetime(2025, 1, 6, 10, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [(1, t0, 1, "000", "web"), (2, t0 + s, 1, "0001", "web"),
            (3, t0 + 5 * s, 1, "0001", "web"), (4, t0 + 6 * s, 1, "4_5", "web"),
            (4, t0 + 6 * s, 1, "4_5", "web"), (5, t0 + 7 * s, 2, "77", "api"),
            (6, t0 - 3600 * s, 2, "555555", "api")]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_search_service_answers_each_request_once(spark):
    out = {r.request_id: r for r in S.search_service(_log(spark), _registry(spark)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[2].hit_ids == ["000001", "000002", "000003"] and out[2].n_hits == 3
    assert out[5].skipped and out[5].n_hits == 0 and out[5].response == "[]"
    assert out[6].n_hits == 0 and not out[6].skipped
    cards = json.loads(out[4].response)
    assert cards == [{"entity_id": "000002", "legal_name": "SAUDE ALFA SA",
                      "tax_id": "00.444.555/0001-02", "location": "Recife/PE"}]


def test_typing_bursts(spark):
    got = sorted((r.session_id, r.final_term, r.n_requests)
                 for r in S.typing_bursts(_log(spark)).collect())
    assert got == sorted([(1, "0001", 2), (1, "0001", 1), (1, "4_5", 1), (2, "77", 1),
                          (2, "555555", 1)])


def test_heavy_terms_and_distinct_estimates(spark, sf001):
    from carrierlake.sources.tables import raw_search_log
    log = raw_search_log(spark, sf001)
    requests = log.dropDuplicates(["request_id"])
    n = requests.count()
    exact = {r.term: r.c for r in requests.groupBy("term").agg(F.count("*").alias("c")).collect()}
    got = {r.term: r.est_count for r in S.heavy_terms(log, 0.001).collect()}
    assert {t for t, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[t] >= (0.001 - 0.0001) * n and abs(exact[t] - c) <= 0.0001 * n
               for t, c in got.items())
    est = {r.day: r.distinct_terms for r in S.approx_distinct_terms(log).collect()}
    true = {r.day: r.n for r in log.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count_distinct("term").alias("n")).collect()}
    assert est.keys() == true.keys()
    assert all(abs(est[d] - true[d]) <= 0.05 * true[d] for d in true)


def test_bursts_do_not_depend_on_bucket_size(spark, sf001):
    from carrierlake.plans import search_reports as SR
    from carrierlake.sources.tables import raw_search_log
    from compare import assert_same_rows
    for seconds in (1, 5):
        bursts = S.typing_bursts(raw_search_log(spark, sf001), bucket_seconds=seconds)
        assert_same_rows(bursts, sf001, SR.TYPING_BURST_FINAL_TERMS_SQL)


def test_terms_match_as_like_does(spark):
    # Made-up tax ids and terms with wildcards, a backslash and other letter case.
    operators = spark.createDataFrame([("1", "12.A\\4%"), ("2", "12xa_4"), ("3", None), ("4", ""), ("4", "12.a")], "entity_id string, tax_id string")
    terms = spark.createDataFrame([(t,) for t in ("2.a", "2.A\\", "2_A", "%4", "a\\4", "4%", "zzz", "_", "", "12X", None)], "term string")
    want = terms.join(operators, F.ilike("tax_id", contains_term_col("term"))).select("term", "entity_id").distinct()
    assert sorted(map(tuple, S.term_matches(terms, operators).collect())) == sorted(map(tuple, want.collect()))
