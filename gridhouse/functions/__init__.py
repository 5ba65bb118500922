"""Column expressions built only from Spark built-ins (JVM-side, codegen-friendly)."""

from gridhouse.functions.parsing import (
    hour_period_ts,
    iso_date,
    iso_instant_utc,
    ntz_literal,
    number_from_text,
    report_ts,
)
from gridhouse.functions.numeric import exact_mean, exact_sum, round_half_even, safe_ratio
from gridhouse.functions.hashing import hmac_sha256_hex, row_fingerprint

__all__ = [
    "hour_period_ts",
    "iso_date",
    "iso_instant_utc",
    "ntz_literal",
    "number_from_text",
    "report_ts",
    "exact_mean",
    "exact_sum",
    "round_half_even",
    "safe_ratio",
    "hmac_sha256_hex",
    "row_fingerprint",
]
