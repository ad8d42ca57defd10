"""Fill-in-the-middle examples against plain slicing, and their way back. All texts are made up."""

from __future__ import annotations

import hashlib

from carrierlake.llm.fill_in_middle import FRAME_BYTES, Frames, example_texts, fill_in_middle, restored, with_digests

SCHEMA = "doc_id long, text string, form string, n int"


def expected(doc_id: int | None, text: str) -> tuple:
    n, digest = len(text), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def odd_texts() -> list[str | None]:
    long_text = "".join(f"línea {k} 日本 🙂 < P> " for k in range(30_000))
    return [None, "", "a", "é", "<", "ab<P>cd", "<P", "S>", "word " * 50, "word " * 50, "🙂" * 40_000, long_text, "x" * FRAME_BYTES,
            *(f"text number {k} with its words" for k in range(60))]


def test_examples_equal_plain_slicing(spark):
    texts = odd_texts()
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)] + [(None, "no id here", None, None)]
    examples = fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: r for r in example_texts(examples).collect()}
    digests = {r.doc_id: r for r in with_digests(examples).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        row, want = found[doc_id], expected(doc_id, text or "")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.example) == want
        assert digests[doc_id].output_sha256 == hashlib.sha256(want[-1].encode()).hexdigest()
        assert digests[doc_id].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert with_digests(fill_in_middle(spark.createDataFrame([], SCHEMA))).collect() == []


def test_whole_frames_stay_compressed():
    text = "".join(f"{k} éä " for k in range(60_000)).encode()
    source, target = Frames.of(text), Frames()
    source.copy(100, source.chars - 100, target)
    target.close()
    assert len(source.data) > 5
    assert set(source.data[1:-1]) <= set(target.data)
    assert b"".join(restored(target.data, "plain")).decode() == text.decode()[100:-100]
