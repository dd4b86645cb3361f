"""Fingerprints of documents that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of the vectors of its
paragraphs, each lane modulo a power of two.  The order of paragraphs therefore doesn't matter, and a
stored fingerprint follows an edit without the whole text: subtract what went, add what came
(:func:`changed`).

A paragraph's vector has two parts:

* ``EXACT`` lanes of 64 bits hold a hash of the whole paragraph.  They tell different multisets apart.
* ``LANES`` lanes of 32 bits count the paragraph's runs of ``RUN`` bytes, each with a sign and a lane that
  its hash chooses.  The angle between two such vectors estimates how much two texts share, to about
  one part in the square root of ``LANES``, even where every paragraph was touched (:func:`likeness`).

Paragraphs end at line feeds.  Empty ones don't count, so a null text, an empty one and one of line feeds
alone have the same fingerprint: all zeros.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT, LANES, RUN = 4, 256, 16
#: Bytes of a fingerprint.
WIDTH = 8 * EXACT + 4 * LANES
_GAP = b"\n" * RUN
_SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BITS = np.uint64(64 - (2 * LANES - 1).bit_length())


def paragraph_sum(text: str | None) -> bytes:
    """The fingerprint of one text, ``WIDTH`` bytes long."""
    data = (text or "").encode("utf-8")
    paragraphs = [p for p in data.split(b"\n") if p]
    if not paragraphs:
        return bytes(WIDTH)
    hashes = [xxhash.xxh3_128_digest(p, seed) for p in paragraphs for seed in (1, 2)]
    exact = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, EXACT).sum(0, dtype=np.uint64)
    # With a gap before each paragraph, every one of its bytes ends one run, and no run spans two.
    spaced = _GAP + _GAP.join(paragraphs)
    eight = np.ndarray(len(spaced) - 7, "<u8", spaced, strides=(1,))
    first, last = eight[1:-8], eight[9:]
    places = (first * _SPREAD[0] ^ last) * _SPREAD[1] >> _BITS
    counts = np.bincount(places[last >> np.uint64(56) != 10].view(np.int64), minlength=2 * LANES)
    return exact.astype("<u8").tobytes() + (counts[:LANES] - counts[LANES:]).astype("<u4").tobytes()


def _lanes(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(fingerprint, "<u8", EXACT), np.frombuffer(fingerprint, "<u4", offset=8 * EXACT)


def _changed(fingerprint: bytes, removed: str | None, added: str | None) -> bytes:
    parts = zip(_lanes(fingerprint), _lanes(paragraph_sum(removed)), _lanes(paragraph_sum(added)), strict=True)
    return b"".join((now - gone + new).tobytes() for now, gone, new in parts)


def _likeness(one: bytes, two: bytes) -> float:
    if one == two:
        return 1.0
    x, y = (_lanes(f)[1].view("<i4").astype(float) for f in (one, two))
    size = np.sqrt((x @ x) * (y @ y))
    return float(np.clip(x @ y / size, 0, 1)) if size else 0.0


@F.arrow_udf(T.BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text of a column."""
    return pa.array([paragraph_sum(t.as_py()) for t in texts], pa.binary())


@F.arrow_udf(T.BinaryType())
def changed(fingerprints: pa.Array, removed: pa.Array, added: pa.Array) -> pa.Array:
    """Fingerprints after whole paragraphs were removed from the texts and others added, anywhere."""
    rows = zip(fingerprints.to_pylist(), removed.to_pylist(), added.to_pylist(), strict=True)
    return pa.array([None if row[0] is None else _changed(*row) for row in rows], pa.binary())


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, two: pa.Array) -> pa.Array:
    """How much two texts share by their fingerprints, from 0 to 1; equal fingerprints give 1."""
    rows = zip(one.to_pylist(), two.to_pylist(), strict=True)
    return pa.array([None if None in row else _likeness(*row) for row in rows], pa.float64())
