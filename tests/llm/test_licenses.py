"""License findings against plain searches and hand-made statements."""

from __future__ import annotations

import re

import time

import pytest

from carrierlake.llm.licenses import BASE_PHRASES, build_rules, detect, scan_licenses

SCHEMA = "doc_id long, text string, labels string, score string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_places(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    places = [(k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    first = [k for k, _ in places]
    return (len(words), len(places), min(first, default=None), max(first, default=None),
            ",".join(sorted({label for _, label in places})))


def test_base_phrases_are_found_wherever_they_stand(spark):
    texts = [None, "", "...", "Released under the MIT License.", "under the mit licensed", "xunder the mit license",
             "CC-BY-NC, cc by\nnc! cc by nc-sa", "cc by ncé", "Apache License, Version 2.0; apache license version 20",
             "under the MIT license " * 3, "word " * 40000 + "CC BY NC", "KELVIN K under the mit license"]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y")], SCHEMA)
    got = scan_licenses(df).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_places(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score == 0) == (r.labels == "")


@pytest.mark.parametrize("text,labels", [
    ("licensed under the gnu lesser general public license version 3", {"lgpl"}),
    ("licensed under the gnu general public license version 2", {"gpl-2"}),
    ("this is cc by nc sa 4 0", {"cc-by-nc-sa"}),
    ("spdx license identifier mpl 2 0 and mozilla public license", {"mpl-2"}),
    ("free and unencumbered software released into the public domain", {"unlicense"}),
    ("a summit on the general public", set()),
])
def test_the_widest_rule_of_highest_priority_wins(text, labels):
    assert {rule.label for *_, rule in detect(f" {text} ".encode(), build_rules())} == labels


def test_short_names_count_after_an_announcing_phrase(spark):
    want = {"SPDX-License-Identifier: MIT": "mit", "licensed under MIT": "mit", "License: ISC": "isc",
            "Released under the terms of the MIT.": "mit", "license: zlib": "zlib", "distributed under BSD": "bsd",
            "License: BSD 3-Clause": "bsd-3", "komm mit": "", "MIT and ISC and BSD": ""}
    got = scan_licenses(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(want)], SCHEMA)).collect()
    assert {list(want)[r.doc_id]: r.labels for r in got} == want


def test_many_findings_in_one_text_take_linear_time(spark):
    start = time.perf_counter()
    row = scan_licenses(spark.createDataFrame([(1, "under the mit license and gpl version 2 " * 30_000, "", "")], SCHEMA)).first()
    assert (row.n_base, row.first_word, row.last_word) == (30_000, 0, 29_999 * 8)
    assert time.perf_counter() - start < 20


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
