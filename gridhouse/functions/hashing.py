"""Hashes computed inside Spark: row fingerprints, HMAC signatures, stable ids."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHA256_BLOCK = 64


def row_fingerprint(*cols: str) -> Column:
    """Hex SHA-256 over the named columns, null-aware and stable across runs.

    The columns are serialized as one JSON object with nulls kept, so
    ('a', NULL) and (NULL, 'a') differ, and NULL differs from the text 'null'.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.sha2(doc, 256)


def _hmac_pads(secret: bytes) -> tuple[bytes, bytes]:
    key = hashlib.sha256(secret).digest() if len(secret) > _SHA256_BLOCK else secret
    key = key.ljust(_SHA256_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(body, secret: bytes | str) -> Column:
    """Lower-case hex HMAC-SHA256 (RFC 2104) of a BINARY column under ``secret``.

    Spark has no HMAC function, so the inner and outer key pads are built once
    on the driver and the two SHA-256 passes run as column expressions.
    The pads appear in query plans, so use this on landed data only.
    """
    secret_bytes = secret.encode("utf-8") if isinstance(secret, str) else secret
    ipad, opad = _hmac_pads(secret_bytes)
    body = F.col(body) if isinstance(body, str) else body
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), body), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def stable_id(*cols) -> Column:
    """Deterministic text id from the given columns (hex SHA-256, 32 chars)."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    return F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 32)
