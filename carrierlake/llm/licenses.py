"""License statements in documents, by ordered signature rules.

A rule is a regular expression over a text's words with a label, a priority and a
keyword. Most rules come from two tables, names of licenses and phrases that
announce one, as every name can follow every phrase. Texts without any keyword skip all
rules, and a rule runs only where its keyword occurs. Where detections overlap, one that
lies inside another of the same or a higher priority is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carrierlake.llm.stored import with_tasks_importing
from carrierlake.llm.texts import chunks

#: Phrases that always count wherever their words stand in a row, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword and name of each license, as words in lower case.
LICENSES = (
    ("agpl-3", "affero", r"gnu affero general public license(?: version 3| v3)?"),
    ("agpl-3", "agpl", r"a?gnu agpl(?: v?3)?|agpl(?: v?3)?(?: 0)?"),
    ("apache-1", "apache", r"apache (?:software )?license (?:version )?1(?: [01])?"),
    ("apache-2", "apache", r"apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?(?: license)?"),
    ("artistic", "artistic", r"artistic license(?: 2(?: 0)?)?"),
    ("bsd-2", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd|freebsd)(?: license)?"),
    ("bsd-3", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("boost-1", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: \d 0)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: \d 0)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: \d 0)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: \d 0)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: \d 0)?"),
    ("cc-by", "cc", r"cc by(?: \d 0)?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: \d 0)?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike(?: \d 0)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: \d 0)?"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s?(?: \d 0)?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: \d 0)?"),
    ("cc-by", "creative", r"creative commons attribution(?: \d 0)?"),
    ("cddl-1", "cddl", r"cddl(?: 1(?: [01])?)?"),
    ("cddl-1", "common", r"common development and distribution license"),
    ("ecl-2", "educational", r"educational community license"),
    ("epl", "eclipse", r"eclipse public license(?: v?[12](?: 0)?)?"),
    ("eupl", "european", r"european union public licen[cs]e(?: v?1 [012])?"),
    ("gfdl", "documentation", r"gnu free documentation license(?: version 1 \d)?"),
    ("gpl-2", "general", r"gnu general public license (?:version |v)2(?: 0)?"),
    ("gpl-3", "general", r"gnu general public license (?:version |v)3(?: 0)?"),
    ("gpl", "general", r"gnu general public license"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl", "gpl", r"gnu gpl"),
    ("isc", "isc", r"isc license"),
    ("lgpl", "lesser", r"gnu (?:lesser|library) general public license(?: (?:version |v)[23](?: [01])?)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?(?:version |v)?[23](?: [01])?)?"),
    ("mit", "mit", r"mit(?: style)? license|mit x11(?: license)?|expat license"),
    ("mpl-1", "mozilla", r"mozilla public license (?:version |v)?1(?: [01])?"),
    ("mpl-2", "mozilla", r"mozilla public license(?: (?:version |v)?2(?: 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("odbl", "database", r"open database license(?: v?1 0)?"),
    ("ofl-1", "font", r"sil open font license(?: version)?(?: 1 1)?"),
    ("osl-3", "open", r"open software license(?: v)?(?: 3 0)?"),
    ("psf-2", "python", r"python software foundation license(?: version 2)?"),
    ("public-domain", "domain", r"public domain"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl-2", "zope", r"zope public license"),
)

#: Priority, score and phrase in which a license is named; "@" stands for the name.
PHRASES = (
    (4, 1.0, r"(?:dual )?(?:licensed|released|distributed|available|published|provided|offered|shared) (?:to you )?under "
             r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?@"),
    (4, 1.0, r"(?:redistribute|modify|use) (?:it|them|this file) under the terms of (?:the )?@"),
    (4, 1.0, r"spdx license identifier @"),
    (3, 0.8, r"(?:licen[cs]e|licen[cs]ing|rights) (?:is |are )?(?:the )?@"),
    (3, 0.8, r"(?:covered|governed|protected) by (?:the )?@"),
    (1, 0.4, r"@"),
)

#: Names that are clear only after one of the phrases that announce a license.
SHORT_NAMES = (("mit", "mit", "mit"), ("isc", "isc", "isc"), ("zlib", "zlib", "zlib"), ("bsd", "bsd", "bsd"))
ANNOUNCING = PHRASES[:4]

#: Sentences that belong to one license, or to none: label, keyword, priority, score, words.
SENTENCES = (
    ("mit", "hereby", 5, 1.0, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", 5, 1.0, r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", 5, 1.0, r"redistribution and use in source and binary forms with or without modification"),
    ("apache-2", "compliance", 5, 1.0, r"you may not use this file except in compliance with the license"),
    ("unlicense", "unencumbered", 5, 1.0, r"free and unencumbered software released into the public domain"),
    ("zlib", "altered", 5, 1.0, r"altered source versions must be plainly marked as such"),
    ("gpl", "redistribute", 2, 0.7, r"you can redistribute it and or modify it under the terms of the gnu"),
    ("proprietary", "reserved", 2, 0.6, r"all rights reserved"),
    ("proprietary", "confidential", 2, 0.6, r"confidential and proprietary"),
    ("proprietary", "permission", 2, 0.7, r"(?:reproduced|copied|redistributed) (?:in any form )?without (?:the )?(?:prior )?(?:written )?permission"),
)

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    priority: int
    score: float
    pattern: re.Pattern


def build_rules() -> list[Rule]:
    """All rules, highest priority first."""
    compiled = lambda words: re.compile(rb"(?<= )(?:" + words.encode() + rb")(?= )")
    rules = [Rule(label, keyword.encode(), priority, score, compiled(phrase.replace("@", f"(?:{name})")))
             for priority, score, phrase in PHRASES for label, keyword, name in LICENSES]
    rules += [Rule(label, keyword.encode(), priority, score, compiled(phrase.replace("@", name)))
              for priority, score, phrase in ANNOUNCING for label, keyword, name in SHORT_NAMES]
    rules += [Rule(label, keyword.encode(), priority, score, compiled(words))
              for label, keyword, priority, score, words in SENTENCES]
    return sorted(rules, key=lambda rule: -rule.priority)


def detect(words: bytes, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections that no other contains, as byte ranges of the words parted by single spaces."""
    present = {keyword: keyword in words for keyword in {rule.keyword for rule in rules}}
    found = [(m.start(), m.end(), rule) for rule in rules if present[rule.keyword] for m in rule.pattern.finditer(words)]
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    starts = sorted({start for start, *_ in found})
    reach = [0] * (len(starts) + 1)  # binary indexed tree: the furthest end of a kept detection by its start
    kept: list[tuple[int, int, Rule]] = []
    for start, end, rule in found:
        place = at = bisect_left(starts, start) + 1
        furthest = 0
        while at:
            furthest = max(furthest, reach[at])
            at &= at - 1
        if furthest < end:
            kept.append((start, end, rule))
            while place < len(reach):
                reach[place] = max(reach[place], end)
                place += place & -place
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return license findings for every row of ``docs``.

    Words are runs of ASCII letters and digits and of other non-ASCII characters, with
    A to Z in lower case. ``n_base`` counts the places of the base phrases,
    ``first_word`` and ``last_word`` are the smallest and largest start of one (words
    from 0, null without any), ``base_labels`` their labels. ``labels`` adds those of the
    rules; both are distinct, sorted and joined by commas, and empty without any.
    ``score`` is the highest score among the findings, from 0 to 1. A null text counts
    as empty.
    """
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
    names = [part.split()[0] for part in schema.split(", ")]

    def scan(batches):
        rules = build_rules()
        keyword = re.compile(b"|".join(sorted({rule.keyword for rule in rules} - {b"cc", b"mit"} | {b"cc0", b"licen"}))
                             + rb"|(?<![0-9a-z\x80-\xff])cc[^0-9a-z\x80-\xff]+by"
                             + rb"|under(?:[^0-9a-z\x80-\xff]+[a-z]+){0,7}[^0-9a-z\x80-\xff]+mit(?![0-9a-z\x80-\xff])")
        is_word = np.zeros(256, dtype=bool)
        is_word[48:58] = is_word[97:123] = is_word[128:] = True
        for batch in batches:
            rows = []
            for chunk in chunks(batch.column("text")):
                chunk.lower()
                starts, _ = chunk.spans(is_word[chunk.data])
                counts = np.bincount(chunk.owner(starts), minlength=chunk.rows)
                text = chunk.data.tobytes()
                for i, n_words in enumerate(counts.tolist()):
                    lo, hi = int(chunk.bounds[i]), int(chunk.bounds[i + 1])
                    rows.append((n_words, *(_findings(text[lo:hi], rules) if keyword.search(text, lo, hi)
                                            else (0, None, None, "", "", 0.0))))
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=names)

    return with_tasks_importing(docs).select("doc_id", "text").mapInArrow(scan, schema)


def _findings(text: bytes, rules: list[Rule]) -> tuple:
    words = b" " + b" ".join(_WORD.findall(text)) + b" "
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        place = last = 0
        for match in re.finditer(rb"(?= " + phrase.encode() + rb" )", words):
            place += words.count(b" ", last, match.start())
            last = match.start()
            places.append(place)
            base.add(label)
    kept = detect(words, rules)
    labels = base | {rule.label for *_, rule in kept}
    return (len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), max([1.0 if base else 0.0, *(rule.score for *_, rule in kept)]))
