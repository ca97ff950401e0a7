"""Column encryption with AES-GCM, keys taken from a joined key table.

Values are encrypted as their exact UTF-8 bytes with Spark's built-in
``aes_encrypt(..., 'GCM')``: a random 12-byte IV, the ciphertext and a 16-byte
authentication tag, written as single-line Base64. Decryption checks the tag,
so a wrong key or an altered value fails the job instead of returning garbage.

Keys are never literals. A literal key would appear in query plans, generated
column names and logs; here the key is a column of a joined key table (such as
``crypto_key.key_material``), so only its column name is ever printed. Key
custody is weaker than in a remote key service: executors see the key bytes
while they encrypt. Encrypting the same value twice gives different text.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: Bytes of key material for AES-256.
KEY_BYTES = 32


def encrypt_text(plain: Column, key: Column) -> Column:
    """Single-line Base64 of AES-GCM over the UTF-8 bytes of ``plain``; NULL stays NULL.

    A row without a key fails the job, whatever its plaintext.
    """
    sealed = F.base64(F.aes_encrypt(F.encode(plain, "UTF-8"), key, F.lit("GCM")))
    one_line = F.translate(sealed, "\r\n", "")
    return (
        F.when(key.isNull(), F.raise_error(F.lit("no encryption key for this row")))
        .when(plain.isNull(), F.lit(None).cast("string"))
        .otherwise(one_line)
    )


def decrypt_text(payload: Column, key: Column) -> Column:
    """The text that :func:`encrypt_text` sealed; NULL stays NULL.

    A missing key, a wrong key or an altered payload fails the job.
    """
    opened = F.decode(F.aes_decrypt(F.unbase64(payload), key, F.lit("GCM")), "UTF-8")
    return (
        F.when(key.isNull(), F.raise_error(F.lit("no decryption key for this row")))
        .when(payload.isNull(), F.lit(None).cast("string"))
        .otherwise(opened)
    )


def with_key(df: DataFrame, keys: DataFrame, key_id: str = "key_id", material: str = "key_material") -> DataFrame:
    """``df`` left-joined with the key table on ``key_id``; the key bytes arrive as column ``material``.

    The key table has one row per key id. Spark decides at run time whether it is
    small enough to broadcast.
    """
    return df.join(keys.select(key_id, material), key_id, "left")


@pandas_udf(T.BinaryType())
def _random_key(seed: pd.Series) -> pd.Series:
    return pd.Series([secrets.token_bytes(KEY_BYTES) for _ in range(len(seed))], dtype=object)


_random_key = _random_key.asNondeterministic()


def new_key_material(df: DataFrame, out: str = "key_material") -> DataFrame:
    """Add ``KEY_BYTES`` fresh random bytes per row from the operating system's secure generator.

    The values differ on every evaluation, so write the result before using it
    (a recomputed task would otherwise encrypt under a key nobody recorded).
    """
    return df.withColumn(out, _random_key(F.lit(0)))
