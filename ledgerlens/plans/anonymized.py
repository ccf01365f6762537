"""The ledger as a dataset to share: amounts and dates, without who was involved."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifying columns and the keys that take their place.
KEYS = {"transaction_id": "transaction_key", "department_id": "department_key", "reference_number": "reference_key"}
COLUMNS = (
    "transaction_key string, transaction_date date, department_key string, account_id bigint, "
    "amount decimal(15,2), transaction_type string, reference_key string"
)
MIN_SECRET_BYTES = 16
_BLOCK_BYTES = 64
ROWS_PER_FILE = 1_000_000


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ``value`` under ``secret``, in hexadecimal; NULL stays NULL.

    A plain hash of an id is found again by hashing every possible id. That needs the secret
    here, which goes into an inner and an outer hash.
    """
    key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    key = key.ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def anonymized(postings: DataFrame, secret: bytes) -> DataFrame:
    """Every posting with keys in place of its id, department and reference number.

    Equal values get equal keys, so rows group as they did before; the same value in another
    column gets another key. Descriptions and load times are left out.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"the secret needs at least {MIN_SECRET_BYTES} bytes")
    keys = {new: keyed_hash(F.concat(F.lit(f"{old}:"), F.col(old).cast("string")), secret) for old, new in KEYS.items()}
    names = [field.split()[0] for field in COLUMNS.split(", ")]
    return postings.select(*[keys[n].alias(n) if n in keys else F.col(n) for n in names])


def anonymized_ledger(postings: DataFrame, secret: bytes, target: str) -> DataFrame:
    """Write the anonymized postings as gzipped CSV with a header to ``target``; returns them read back.

    Keys are long hexadecimal text, which takes less than half the room when compressed. A
    compressed file is read by one task, so files are kept to ``ROWS_PER_FILE``.

    The plan of this job contains the secret in a form that can be undone, so plans and event
    logs deserve the same care as the secret.
    """
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    writer = anonymized(postings, secret).write.mode("overwrite").options(**exact)
    writer.options(compression="gzip", maxRecordsPerFile=ROWS_PER_FILE).csv(target)
    return postings.sparkSession.read.schema(COLUMNS).options(**exact).csv(target)
