"""Column encryption: exact round trips, failures on wrong, missing or altered input, keys kept out of plans."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablemend.functions.crypto import decrypt_text, encrypt_text, new_key_material
from tablemend.plans.pii import decrypt_columns, encrypt_columns

# made-up key material for the tests only
KEY_A = bytes(range(32))
KEY_B = bytes(range(1, 33))

TEXTS = ["", "plain", "  trailing blanks  ", "zwei\nZeilen\r\nund mehr", "naïve – 東京 – 🙂", None]


def _frame(spark, key=KEY_A):
    return spark.createDataFrame([(i, t, bytearray(key)) for i, t in enumerate(TEXTS)], "i int, text string, key binary")


def test_round_trip_is_exact(spark):
    df = _frame(spark)
    sealed = df.select("i", "key", encrypt_text(F.col("text"), F.col("key")).alias("sealed"))
    opened = sealed.select("i", decrypt_text(F.col("sealed"), F.col("key")).alias("text")).orderBy("i")
    assert [r.text for r in opened.collect()] == TEXTS


def test_ciphertext_is_single_line_base64_of_iv_text_and_tag(spark):
    long_text = "x" * 5000
    df = spark.createDataFrame([(long_text, bytearray(KEY_A))], "text string, key binary")
    (row,) = df.select(encrypt_text(F.col("text"), F.col("key")).alias("s")).collect()
    assert "\n" not in row.s and "\r" not in row.s
    assert len(row.s) == 4 * math.ceil((len(long_text.encode()) + 28) / 3)


def test_same_value_encrypts_differently(spark):
    df = spark.createDataFrame([("same", bytearray(KEY_A))] * 2, "text string, key binary")
    a, b = [r.s for r in df.select(encrypt_text(F.col("text"), F.col("key")).alias("s")).collect()]
    assert a != b


def test_wrong_key_fails(spark):
    sealed = _frame(spark).select(encrypt_text(F.col("text"), F.col("key")).alias("s"))
    wrong = sealed.withColumn("k2", F.lit(bytearray(KEY_B)))
    with pytest.raises(PySparkException):
        wrong.filter(F.col("s").isNotNull()).select(decrypt_text(F.col("s"), F.col("k2"))).collect()


def test_altered_payload_fails(spark):
    sealed = _frame(spark).filter(F.col("text") == "plain").select(
        "key", encrypt_text(F.col("text"), F.col("key")).alias("s")
    )
    # deliberately corrupted ciphertext, made up for the test: one byte appended
    altered = sealed.select("key", F.base64(F.concat(F.unbase64("s"), F.lit(b"\x00"))).alias("s"))
    with pytest.raises(PySparkException):
        altered.select(decrypt_text(F.col("s"), F.col("key"))).collect()


def test_missing_key_fails(spark):
    df = spark.createDataFrame([("text", None)], "text string, key binary")
    with pytest.raises(PySparkException):
        df.select(encrypt_text(F.col("text"), F.col("key"))).collect()
    with pytest.raises(PySparkException):
        df.select(decrypt_text(F.lit("AAAA"), F.col("key"))).collect()


def test_named_key_columns_round_trip_and_keep_key_out_of_plan(spark):
    keys = spark.createDataFrame([("k1", bytearray(KEY_A)), ("k2", bytearray(KEY_B))], "key_id string, key_material binary")
    people = spark.createDataFrame(
        [("E1", "a@example.test", None), ("E2", "", "+1 555"), ("E2", "ü@example.test", "")],
        "emp_id string, email string, phone string",
    )
    sealed = encrypt_columns(people, keys, "k1", ["email", "phone"])
    assert sealed.columns == ["emp_id", "email_enc", "phone_enc"]
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        sealed.explain("extended")
    plan = buffer.getvalue().lower()
    assert KEY_A.hex() not in plan and "0x000102" not in plan and "k1" in plan
    opened = decrypt_columns(sealed, keys, "k1", ["email", "phone"])
    assert sorted(map(tuple, opened.collect()), key=str) == sorted(map(tuple, people.collect()), key=str)
    with pytest.raises(PySparkException):
        decrypt_columns(sealed, keys, "k2", ["email", "phone"]).collect()
    with pytest.raises(PySparkException):
        encrypt_columns(people, keys, "absent", ["email"]).collect()


def test_new_key_material_is_random_32_bytes(spark):
    keys = new_key_material(spark.range(50)).collect()
    material = [bytes(r.key_material) for r in keys]
    assert all(len(m) == 32 for m in material)
    assert len(set(material)) == 50
