"""Recurring lines go, all others stay as they are."""

from __future__ import annotations

import pytest

from carrierlake.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, text_id string, line string, row string, n_dropped string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", f"r{k}", "c") for k, (i, t) in enumerate(rows)], SCHEMA)


def test_templates_across_documents_are_dropped(spark, prose):
    own = [[" ".join(prose(100 * d + k, 12)) for k in range(6)] for d in range(30)]
    notice = "All content of this site belongs to its owners"
    passage = " ".join(prose(9999, 70))
    texts = []
    for d, lines in enumerate(own):
        extra = [f"Page viewed {d * 7} times since the start of 20{d:02d}"]
        extra += [notice] if d % 2 else []
        extra += [passage] if d < 8 else []
        texts.append("\n".join(lines[:3] + extra + lines[3:]))
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in drop_recurring_lines(table(spark, rows)).collect()}
    for d, lines in enumerate(own):
        assert got[d].text == "\n".join(lines)
        assert got[d].n_dropped == 1 + d % 2 + (d < 8)
        assert (got[d].text_id, got[d].line, got[d].row) == ("a", "b", f"r{d}")


def test_copies_do_not_make_lines_recur(spark, prose):
    text = "\n".join(" ".join(prose(k, 10)) for k in range(8))
    rows = [(i, text) for i in range(40)] + [(None, text), (3, text)]
    got = drop_recurring_lines(table(spark, rows)).collect()
    assert len(got) == 42 and {(r.text, r.n_dropped) for r in got} == {(text, 0)}


def test_many_copies_of_one_text_do_not_keep_a_recurring_line(spark, prose):
    passage = " ".join(prose(9999, 20))
    page = lambda d: [" ".join(prose(100 * d + k, 12)) for k in range(4)]
    rows = [(0, "\n".join([*page(0), passage]))] * 60
    for k in range(60):  # near copies, each with another word changed
        words = "\n".join([*page(1), passage]).split(" ")
        words[k % 40] += "x"
        rows.append((1, " ".join(words)))
    rows += [(d, "\n".join([passage, *page(d)])) for d in range(2, 12)]
    got = drop_recurring_lines(table(spark, rows)).collect()
    assert len(got) == len(rows) and {r.n_dropped for r in got} == {1}
    assert not any(passage in r.text for r in got)


@pytest.mark.parametrize("common,own", [(60, 60), (200, 50), (300, 30)])
def test_a_long_common_frame_is_no_sign_of_copies(spark, prose, common, own):
    frame = [" ".join(prose(9000 + k, common // 5)) for k in range(5)]
    body = [" ".join(prose(d, own)) for d in range(12)]
    rows = [(d, "\n".join([*frame[:3], text, *frame[3:]])) for d, text in enumerate(body)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert got == dict(enumerate(body))


def test_lines_of_one_or_two_words_go_too(spark, prose):
    body = [" ".join(prose(d, 30)) for d in range(12)]
    rows = [(d, f"Menu\n{text}\nRead on\nItem {d}\n{d}") for d, text in enumerate(body)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert got == {d: f"{text}\nItem {d}\n{d}" for d, text in enumerate(body)}


def test_near_copies_keep_their_lines(spark, prose):
    lines = [prose(k, 15) for k in range(10)]
    rows = []
    for d in range(40):
        changed = [list(line) for line in lines]
        changed[d % 10][d % 15] = f"changed{'abcdefghij'[d % 10]}"
        rows.append((d, "\n".join(map(" ".join, changed))))
    got = {r.doc_id: r.text for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert got == dict(rows)


def test_odd_texts_stay(spark, prose):
    repeated = "\n".join(["the same line again here"] * 50 + ["and one more of its own"])
    texts = [None, "", "\n\n", " ", "short", "one two\r\n", "é à ü", " ".join(prose(1, 20000)), repeated, "x\0y z w"]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(table(spark, list(enumerate(texts)))).collect()}
    assert got == {i: (t, 0) for i, t in enumerate(texts)}


def test_empty_table(spark):
    got = drop_recurring_lines(table(spark, []))
    assert got.count() == 0 and got.columns == ["doc_id", "text", "text_id", "line", "row", "n_dropped"]
