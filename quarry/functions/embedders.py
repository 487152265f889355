"""Arrow-batched embedders that have no native Spark expression.

Both work on whole Arrow batches with NumPy: no Python loop runs per
component or per word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

from quarry.functions.hashing import md5_prefix_codes
from quarry.functions.text import words
from quarry.session import ship_package

SEEDED_DIM = 16
TOKEN_HASH_DIM = 64

# Constants of the seeded stub embedder: Scala's MurmurHash3 string hash
# (seed 0xf7ca7fd2) feeding java.util.Random's 48-bit linear congruential generator.
MURMUR_STRING_SEED = 0xF7CA7FD2
MURMUR_C1 = 0xCC9E2D51
MURMUR_C2 = 0x1B873593
MURMUR_MIX_ADD = 0xE6546B64
MURMUR_FMIX1 = 0x85EBCA6B
MURMUR_FMIX2 = 0xC2B2AE35
LCG_MULTIPLIER = 0x5DEECE66D
LCG_INCREMENT = 0xB
LCG_MASK = (1 << 48) - 1

# Up to so many texts are hashed one by one with plain integers: array steps on a few numbers cost more.
FEW_TEXTS = 16

_U32 = np.uint32


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << _U32(r)) | (x >> _U32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _U32(MURMUR_C1)
    k = _rotl(k, 15)
    return k * _U32(MURMUR_C2)


def _chain(keys: list[int]) -> int:
    """The hash of one text's mixed blocks, before its tail and length."""
    h = MURMUR_STRING_SEED
    for key in keys:
        h ^= key
        h = ((h << 13 | h >> 19) * 5 + MURMUR_MIX_ADD) & 0xFFFFFFFF
    return h


def murmur3_string_hash(texts: list[str]) -> np.ndarray:
    """Scala ``MurmurHash3.stringHash`` of each text, as int32, vectorised across texts.

    Blocks are pairs of UTF-16 units ``(first << 16) + second``; an odd last
    unit is mixed as a tail; the hash is finalised with the unit count.
    """
    n = len(texts)
    encoded = [t.encode("utf-16-le") for t in texts]
    lengths = np.fromiter((len(b) // 2 for b in encoded), dtype=np.int64, count=n)
    max_len = int(lengths.max()) if n else 0
    units = np.zeros((n, max_len + (max_len % 2)), dtype=np.uint32)
    flat = np.frombuffer(b"".join(encoded), dtype="<u2").astype(np.uint32)
    rows = np.repeat(np.arange(n), lengths)
    offsets = np.concatenate(([0], np.cumsum(lengths)[:-1])) if n else np.zeros(0, dtype=np.int64)
    cols = np.arange(flat.size) - np.repeat(offsets, lengths)
    units[rows, cols] = flat
    h = np.full(n, MURMUR_STRING_SEED, dtype=np.uint32)
    n_blocks = lengths // 2
    with np.errstate(over="ignore"):
        keys = _mix_k((units[:, 0::2] << _U32(16)) + units[:, 1::2])
        if n <= FEW_TEXTS:
            h = np.array([_chain(row[:b].tolist()) for row, b in zip(keys, n_blocks)], dtype=np.uint32)
        else:
            for b in range(max_len // 2):
                h = np.where(n_blocks > b, _rotl(h ^ keys[:, b], 13) * _U32(5) + _U32(MURMUR_MIX_ADD), h)
        odd = (lengths % 2) == 1
        if odd.any():
            tail = units[np.arange(n), np.maximum(lengths - 1, 0)]
            h = np.where(odd, h ^ _mix_k(tail), h)
        h = h ^ lengths.astype(np.uint32)
        h ^= h >> _U32(16)
        h *= _U32(MURMUR_FMIX1)
        h ^= h >> _U32(13)
        h *= _U32(MURMUR_FMIX2)
        h ^= h >> _U32(16)
    return h.view(np.int32)


def seeded_vectors(texts: list[str], dim: int = SEEDED_DIM) -> np.ndarray:
    """``dim`` floats per text: draws of ``java.util.Random(stringHash(text)).nextFloat()``."""
    seeds = murmur3_string_hash(texts).astype(np.int64)
    state = (seeds.astype(np.uint64) ^ np.uint64(LCG_MULTIPLIER)) & np.uint64(LCG_MASK)
    out = np.empty((len(texts), dim), dtype=np.float32)
    with np.errstate(over="ignore"):
        for i in range(dim):
            state = (state * np.uint64(LCG_MULTIPLIER) + np.uint64(LCG_INCREMENT)) & np.uint64(LCG_MASK)
            out[:, i] = (state >> np.uint64(24)).astype(np.float64) / float(1 << 24)
    return out


@pandas_udf(ArrayType(FloatType()))
def _seeded_udf(texts: pd.Series) -> pd.Series:
    valid = texts.notna().to_numpy()
    result = [None] * len(texts)
    if valid.any():
        vecs = seeded_vectors(texts[valid].tolist())
        for i, vec in zip(np.flatnonzero(valid), vecs):
            result[i] = vec
    return pd.Series(result, dtype=object)


def seeded_embedding(text: Column) -> Column:
    """Repeatable 16-component vector derived only from the text; null text gives null."""
    ship_package()
    return _seeded_udf(text)


@pandas_udf(ArrayType(FloatType()))
def _signed_bincount_udf(codes: pd.Series) -> pd.Series:
    n = len(codes)
    lengths = np.fromiter((0 if c is None else len(c) for c in codes), dtype=np.int64, count=n)
    out = np.zeros((n, TOKEN_HASH_DIM), dtype=np.float32)
    if lengths.sum():
        flat = np.concatenate([np.asarray(c, dtype=np.int64) for c in codes if c is not None and len(c)])
        rows = np.repeat(np.arange(n), lengths)
        signs = np.where((flat // TOKEN_HASH_DIM) % 2 == 0, 1.0, -1.0)
        idx = rows * TOKEN_HASH_DIM + (flat % TOKEN_HASH_DIM)
        out = np.bincount(idx, weights=signs, minlength=n * TOKEN_HASH_DIM).astype(np.float32)
        out = out.reshape(n, TOKEN_HASH_DIM)
    return pd.Series(list(out))


def token_hash_embedding(text: Column) -> Column:
    """64-component signed feature-hash vector of the text's vocabulary words.

    Each word occurrence adds +1 to component ``h mod 64`` when ``h div 64``
    is even and -1 otherwise, ``h`` being its MD5 prefix code.  Hashing and
    tokenising stay native; only the per-row bincount runs in NumPy.  Text
    without words gives 64 zeros.
    """
    ship_package()
    return _signed_bincount_udf(md5_prefix_codes(F.coalesce(words(text), F.array().cast("array<string>"))))
