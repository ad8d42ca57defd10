"""Cutting texts into pieces that byte-level BPE encodes independently.

The split pattern of the byte-level tokenizers has a boundary at each of these places,
whatever else the text holds, and a piece between two of them has the same tokens
alone as in its text:

* between letters, digits and other visible characters of ASCII, except after an
  apostrophe that a letter follows;
* between a visible character and white space after it;
* before the last of the white-space characters that a visible one follows, and also
  after it if it is no space.

The boundaries of many texts are found at once with array operations. White space
outside ASCII never gives a boundary of its own, so it stays with its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from carrierlake.llm.texts import IS_SPACE, Chunk, chunks

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Texts are cut in chunks of about so many bytes.
CUT_BYTES = 1 << 22

_OTHER, _VISIBLE, _LETTER, _DIGIT = range(4)
_KIND = np.zeros(256, dtype=np.uint8)  # white space and parts of longer characters are _OTHER
_KIND[:128][~IS_SPACE[:128]] = _VISIBLE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[48:58] = _DIGIT

_WIDE_SPACES = [c.encode() for c in map(chr, range(0x80, 0x3001)) if c.isspace()]
_LEADS_SPACE = np.zeros(256, dtype=bool)
_LEADS_SPACE[[c[0] for c in _WIDE_SPACES]] = True


def pieces(text: str) -> list[str]:
    """The pieces of a text in order; joined, they give the text again."""
    return [piece for chunk in chunks(pa.array([text])) for piece in cut(chunk)[0].to_pylist()]


def cut(chunk: Chunk) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts of a chunk; those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""
    data, n = np.ascontiguousarray(chunk.data), len(chunk.data)
    space, kind = IS_SPACE[data], _KIND[data]
    visible = ~(space | _wide_spaces(data))
    last = space[:-1] & visible[1:]
    inner = chunk.bounds[(chunk.bounds > 0) & (chunk.bounds < n)]
    last[inner - 1] = False  # the visible character belongs to the next text
    first = np.zeros(n + 1, dtype=bool)
    first[1:n] = (space[1:] & visible[:-1]) | (last & (data[:-1] != ord(" ")))
    first[1:n] |= ((kind[1:] != kind[:-1]) & (kind[1:] != _OTHER) & (kind[:-1] != _OTHER)
                   & ~((data[:-1] == ord("'")) & (kind[1:] == _LETTER)))
    first[:max(n - 1, 0)] |= last
    first[chunk.bounds] = True
    starts = np.flatnonzero(first).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return found, np.searchsorted(starts, chunk.bounds)


def _wide_spaces(data: np.ndarray) -> np.ndarray:
    """Marks on the bytes of white-space characters outside ASCII."""
    marks = np.zeros(len(data), dtype=bool)
    leads = np.flatnonzero(_LEADS_SPACE[data])
    after = np.append(data, np.zeros(2, np.uint8))
    for character in _WIDE_SPACES if len(leads) else ():
        at = leads
        for k, byte in enumerate(character):
            at = at[after[at + k] == byte]
        for k in range(len(character)):
            marks[at + k] = True
    return marks


def encode_texts(texts: pa.Array, ids_of: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
    """The ids of every text as binaries, in arrays of consecutive texts.

    ``ids_of`` gives the ids of distinct pieces as large binaries. Null texts count as empty.
    """
    for chunk in chunks(texts, CUT_BYTES):
        found, bounds = cut(chunk)
        found = found.dictionary_encode()
        yield joined(ids_of(found.dictionary).take(found.indices), bounds)


def joined(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Binaries made of the large binaries ``bounds[i]`` to ``bounds[i + 1]`` of a new array ``parts``."""
    _, offsets, data = parts.buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds] if len(parts) else np.zeros(len(bounds), np.int64)
    whole = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), data])
    return whole.cast(pa.binary())
