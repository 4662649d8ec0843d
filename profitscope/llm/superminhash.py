"""SuperMinHash signatures of shingle sets, for many documents at once.

Plain MinHash draws an independent value per element and register. Here each
element visits the registers in the order of a permutation of its own, and its
j-th visit offers a value from [j, j + 1). An element so gives every register
another rank, which lowers the variance of the similarity estimate, and a
document is finished as soon as no register can still improve: later visits
only offer larger values. Long documents need one or two visits per element
instead of one per register.
"""

from __future__ import annotations

import numpy as np

from profitscope.llm.wordhash import mix

_UNSET = np.uint64((1 << 64) - 1)
_STEP = 0xD1342543DE82EF95


def signatures(shingles: np.ndarray, rows: np.ndarray, registers: int) -> np.ndarray:
    """One row of registers per document; rows holds the len + 1 offsets of the documents' shingles.

    registers must be prime: an element's permutation is an arithmetic
    progression modulo that number. Two sets agree in a register with a
    probability equal to their Jaccard similarity. Repeated shingles change
    nothing. A document without shingles keeps all registers at the maximum.
    """
    documents = len(rows) - 1
    out = np.full(documents * registers, _UNSET)
    owner = np.repeat(np.arange(documents) * registers, np.diff(rows))
    seed = mix(shingles + np.uint64(_STEP))
    place = (seed % np.uint64(registers)).astype(np.int64)
    stride = ((seed >> np.uint64(32)) % np.uint64(registers - 1)).astype(np.int64) + 1
    for visit in range(registers):
        drawn = mix(seed + np.uint64(_STEP * visit % (1 << 64))) >> np.uint64(32)
        np.minimum.at(out, owner + place, drawn | np.uint64(visit << 32))
        unfinished = (out.reshape(documents, registers) >= np.uint64((visit + 1) << 32)).any(axis=1)
        going_on = unfinished[owner // registers]
        if not going_on.any():
            break
        if not going_on.all():
            owner, seed, place, stride = owner[going_on], seed[going_on], place[going_on], stride[going_on]
        place = (place + stride) % registers
    return out.reshape(documents, registers)


def band_keys(registers: np.ndarray, bands: int, width: int) -> np.ndarray:
    """One 64-bit key per document and band of width registers; equal keys mean equal registers."""
    keys = np.zeros((len(registers), bands), np.uint64)
    for i in range(width):
        keys = mix(keys ^ registers[:, i : bands * width : width]) + np.uint64(i)
    return mix(keys + np.arange(bands, dtype=np.uint64))
