"""Fill-in-the-middle examples, cut from texts kept as seekable compressed frames.

A model learns to fill gaps from texts whose middle is moved to the end. A text is
stored as independent Zstandard frames, each with the number of characters before
it. Cutting a text decompresses only the frames that hold the two cuts; all others go
into the example as they are. Examples are read back frame by frame, so no text
is ever held uncompressed next to its example.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from carrierlake.llm.stored import with_tasks_importing

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The order in which the forms write their parts.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
FRAMES = pa.list_(pa.struct([("first_char", pa.int64()), ("data", pa.binary())]))
_INNER_BYTES = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character
# Each holds working memory of its own, so all texts of a worker share one.
_PACK = zstandard.ZstdCompressor(level=1)
_UNPACK = zstandard.ZstdDecompressor()


class Frames:
    """A text as compressed frames; frame k begins with character ``firsts[k]``."""

    def __init__(self):
        self.firsts: list[int] = []
        self.data: list[bytes] = []
        self.chars = 0
        self._open: list[bytes] = []
        self._last: tuple[int, bytes] = (-1, b"")

    @classmethod
    def of(cls, text: bytes) -> Frames:
        frames, start = cls(), 0
        while start < len(text):
            end = min(start + FRAME_BYTES, len(text))
            while end < len(text) and text[end] & 0xC0 == 0x80 and end > start + 1:
                end -= 1
            frames.write(text[start:end])
            frames.close()
            start = end
        return frames

    def write(self, text: bytes) -> None:
        """Add a short piece of text; it stays within one frame."""
        self._open.append(text)
        if sum(map(len, self._open)) >= FRAME_BYTES:
            self.close()

    def close(self) -> None:
        """End the frame that is being written."""
        text = b"".join(self._open)
        self._open = []
        if text:
            self._add(_PACK.compress(text), len(text.translate(None, _INNER_BYTES)))

    def _add(self, frame: bytes, chars: int) -> None:
        self.firsts.append(self.chars)
        self.data.append(frame)
        self.chars += chars

    def read(self, k: int) -> bytes:
        if self._last[0] != k:
            self._last = k, _UNPACK.decompress(self.data[k])
        return self._last[1]

    def copy(self, start: int, end: int, target: Frames) -> None:
        """Add characters ``start`` to ``end`` to ``target``; whole frames stay compressed."""
        k = max(int(np.searchsorted(self.firsts, start, side="right")) - 1, 0)
        while k < len(self.data) and self.firsts[k] < end:
            first, after = self.firsts[k], self.firsts[k + 1] if k + 1 < len(self.data) else self.chars
            if start <= first and after <= end and after - first >= FRAME_BYTES // 8:
                target.close()
                target._add(self.data[k], after - first)
            elif start < end:
                text = self.read(k)
                places = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
                places = np.append(places, len(text))
                target.write(text[places[max(start - first, 0)]:places[min(end, after) - first]])
            k += 1


def cut(doc_id, text: bytes, seed: int, plain_percent: int,
        spm_percent: int) -> tuple[Frames, int, str, int | None, int | None]:
    """The frames of one text's example, the text's length, the form and the lengths of prefix and middle."""
    source = Frames.of(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, kind, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or kind % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return source, source.chars, "plain", None, None
    lower, upper = sorted((first % (source.chars + 1), second % (source.chars + 1)))
    form = "spm" if order % 100 < spm_percent else "psm"
    parts = {PREFIX: (0, lower), MIDDLE: (lower, upper), SUFFIX: (upper, source.chars)}
    example = Frames()
    for mark in FORMS[form]:
        example.write(mark)
        source.copy(*parts[mark], example)
    example.close()
    return example, source.chars, form, lower, upper - lower


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Return ``doc_id, n, form, prefix_chars, middle_chars, example`` for every row of ``docs``.

    Two cuts, drawn from a hash of ``seed`` and ``doc_id``, part a text of ``n`` characters
    into prefix, middle and suffix. ``form`` is the order in the example: ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (the text as it is).
    ``example`` is the list of compressed frames; :func:`example_texts` reads it.

    A null text counts as empty. Empty texts, texts that hold a marker and
    ``plain_percent`` of the others stay plain; their lengths of prefix and middle are null.
    A null ``doc_id`` is hashed as an empty one. Equal rows give equal
    examples; an empty table gives an empty result, and further columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cut(doc_id.as_py(), text.as_py() or b"", seed, plain_percent, spm_percent)
                    for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))]
            frames = [[{"first_char": c, "data": d} for c, d in zip(r[0].firsts, r[0].data)] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string()),
                 pa.array([r[3] for r in rows], pa.int64()), pa.array([r[4] for r in rows], pa.int64()),
                 pa.array(frames, FRAMES)], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "example"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_tasks_importing(docs).selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(
        scan, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, "
              "example array<struct<first_char: long, data: binary>>")


def pieces(frames: list[bytes]) -> Iterator[bytes]:
    """The text of compressed frames, one frame at a time."""
    return map(_UNPACK.decompress, frames)


def restored(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The original text of an example, piece by piece: its parts are found by their markers."""
    if form == "plain":
        yield from pieces(frames)
        return
    parts: dict[bytes, list[tuple[int, int, int]]] = {}
    marks, current = list(FORMS[form]), b""
    for k, text in enumerate(pieces(frames)):
        start = 0
        while marks and (at := text.find(marks[0], start)) >= 0:
            if current:
                parts[current].append((k, start, at))
            current, start = marks.pop(0), at + len(PREFIX)
            parts[current] = []
        parts[current].append((k, start, len(text)))
    last, text = -1, b""
    for mark in (PREFIX, MIDDLE, SUFFIX):
        for k, start, end in parts[mark]:
            if k != last:
                last, text = k, _UNPACK.decompress(frames[k])
            yield text[start:end]


def example_texts(examples: DataFrame) -> DataFrame:
    """The examples of :func:`fill_in_middle` with ``example`` as plain text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(pieces([f["data"] for f in frames.as_py()])) for frames in batch.column("example")]
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if name == "example" else batch.column(name)
                       for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    schema = ", ".join(f"`{f.name}` {'string' if f.name == 'example' else f.dataType.simpleString()}"
                       for f in examples.schema.fields)
    return examples.mapInArrow(scan, schema)


def with_digests(examples: DataFrame) -> DataFrame:
    """Replace ``example`` by the SHA-256 of its text and of the original text rebuilt from it."""
    def digest(parts: Iterator[bytes]) -> str:
        total = hashlib.sha256()
        for part in parts:
            total.update(part)
        return total.hexdigest()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written, rebuilt = [], []
            for form, frames in zip(batch.column("form").to_pylist(), batch.column("example")):
                data = [f["data"] for f in frames.as_py()]
                written.append(digest(pieces(data)))
                rebuilt.append(digest(restored(data, form)))
            kept = [name for name in batch.schema.names if name != "example"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(written, pa.string()),
                                              pa.array(rebuilt, pa.string())], names=[*kept, "output_sha256", "restored_sha256"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema.fields if f.name != "example")
    return examples.mapInArrow(scan, f"{schema}, output_sha256 string, restored_sha256 string")
