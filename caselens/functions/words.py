"""The tokeniser of ``functions.text`` over Arrow columns, for tasks that handle whole batches of texts.

Every byte of a character outside ASCII is itself outside ASCII, so that texts can be split byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: For each byte its lower-case letter, or a space.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else 32 for b in range(256))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, repeats kept, and how many each text has; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    letters = np.frombuffer(data[ends[0]:ends[-1]].to_pybytes().translate(LETTERS), np.uint8)
    ends = ends - ends[0]
    inside = letters != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(letters)]
    first[begins] = inside[begins]
    starts, kept = np.flatnonzero(first), letters[inside]
    bounds = np.append(np.flatnonzero(first[inside]), len(kept))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(kept)])
    return words, np.diff(np.searchsorted(starts, ends))
