"""Secret scans that tell live-looking credentials from copied examples.

Texts are searched for three fixed kinds of secrets and for tokens: long runs that mix capitals, small letters and
digits. A token alone is weak evidence, so its value's owners are counted over the whole corpus. One that many owners
share is an example that everybody copies; one that few owners have looks like a real credential and is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: A value with at most so many owners looks like their own.
MOST_OWNERS = 2

Span = tuple[str, int, int, str]


def base_spans(text: str) -> list[Span]:
    """(kind, start, end, value) of every password-like assignment, access key and hexadecimal key."""
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def token_spans(text: str, taken: list[Span]) -> list[Span]:
    """Long tokens with a capital, a small letter and a digit, apart from the spans already ``taken`` (by start)."""
    found, place, reach = [], 0, 0
    for m in TOKEN.finditer(text):
        # reach is the furthest end of all spans that start before this token ends
        while place < len(taken) and taken[place][1] < m.end():
            reach = max(reach, taken[place][2])
            place += 1
        if reach <= m.start() and all(re.search(kind, m[0]) for kind in ("[0-9]", "[A-Z]", "[a-z]")):
            found.append(("token", *m.span(), m[0]))
    return found


FOUND = "array<struct<kind: string, start: int, end: int, value: string>>"


def find_spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """All candidate spans of each text; values are given by their SHA-256, so no secret is written anywhere."""
    for batch in texts:
        out = []
        for text in batch:
            spans = base_spans(text)
            spans = spans + token_spans(text, spans)
            out.append([(k, a, b, hashlib.sha256(v.encode()).hexdigest()) for k, a, b, v in spans])
        yield pd.Series(out)


def scan_secrets(docs: DataFrame, most_owners: int = MOST_OWNERS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, source, text): (doc_id, found).

    ``source`` is the owner and each document a repository of its own. ``found`` lists the spans by start, each with
    the numbers of ``documents`` and ``owners`` that hold its value; a null source is an owner too. Tokens with more
    than ``most_owners`` are left out. Positions count code points, ends are exclusive. A null text has no spans.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "spans")  # texts are searched once; what follows needs only the few spans
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        F.pandas_udf(find_spans, FOUND)(F.coalesce("text", F.lit(""))).alias("found"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    spans = rows.select("row", "source", F.explode("found").alias("span")).select("row", "source", "span.*")
    owners = (
        spans.groupBy("value", "source")
        .agg(F.count_distinct("row").alias("documents"))
        .groupBy("value")
        .agg(F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("owners"))
    )
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    judged = (
        spans.join(owners, "value")
        .filter((F.col("kind") != "token") | (F.col("owners") <= most_owners))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", order.alias("place"), "kind", "end", "documents", "owners"))))
        .toDF("found_row", "found")
    )
    none = F.array().cast(judged.schema["found"].dataType)
    return (
        rows.select("row", "doc_id")
        .join(judged, F.col("row") == F.col("found_row"), "left")
        .select("doc_id", F.coalesce("found", none).alias("found"))
    )


def _written(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: counts by kind, spans, and how many values look owned rather than copied."""
    found = scan_secrets(read_named(spark, data_dir, "documents", ["doc_id", "source", "text"]))
    base = F.filter("found", lambda s: s["kind"] != "token")
    kinds = F.transform("found", lambda s: s["kind"])
    others = {f"n_{k}": F.size(F.array_remove(kinds, k)) for k in KINDS[:3]}
    return found.select(
        "doc_id",
        *[(F.size("found") - left).cast("long").alias(name) for name, left in others.items()],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["owners"] <= MOST_OWNERS)).cast("long").alias("n_owned"),
        F.size(F.filter("found", lambda s: s["owners"] > MOST_OWNERS)).cast("long").alias("n_copied"),
    )
