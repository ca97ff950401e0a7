"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` neighbouring hashes the smallest is kept,
the rightmost if several are equal, with its position. Two texts that share a run of at least
``GRAM + WINDOW - 1`` characters therefore keep at least one common hash, and the kept positions tell where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablemend.llm.words import BASE, mixed, released
from tablemend.sources.tables import read_named

#: Texts that share 20 characters in a row have a common hash, so short texts can be compared too.
GRAM, WINDOW = 12, 9
#: Characters handled at once.
BLOCK = 1 << 20
LOW = np.uint64(0xFFFFFFFF)


def _combine(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every run of ``size`` values; join(left, right, n) merges neighbouring runs, n being the right one's length."""
    done, width, out = 0, 1, None
    while True:
        if size & width:
            n = len(values) - done if out is None else min(len(out), len(values) - done)
            out = values if out is None else join(out[:n], values[done : done + n], width)
            done += width
        if done == size:
            return out
        values = join(values[:-width], values[width:], width)
        width *= 2


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes and their positions, in the order of the text.

    A text shorter than ``gram`` is hashed as a whole; an empty text has no hashes.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gram = min(gram, len(points))
    window = min(window, len(points) - gram + 1)
    hashes, positions = [], []
    for start in range(0, len(points) - gram - window + 2, BLOCK):
        part = points[start : start + BLOCK + gram + window - 2].astype(np.uint64) + np.uint64(1)
        rolled = _combine(part, gram, lambda a, b, n: a * np.uint64(pow(BASE, n, 1 << 64)) + b)
        place = np.arange(len(rolled), dtype=np.uint64)
        # the hash above, the position's complement below: the minimum is the rightmost smallest hash
        kept = _combine((mixed(rolled) & ~LOW) | (LOW - place), window, lambda a, b, _: np.minimum(a, b))
        kept = kept[np.concatenate(([True], kept[1:] != kept[:-1]))]
        hashes.append(kept >> np.uint64(32))
        positions.append((LOW - (kept & LOW)).astype(np.int64) + start)
    hashes, positions = np.concatenate(hashes), np.concatenate(positions)
    new = np.concatenate(([True], positions[1:] != positions[:-1]))
    return hashes[new], positions[new]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, next_text): each text with that of the next higher id; the last gets the first one's.

    Ids are cut into ranges of about equal counts. The first document of each range is also sent to the range
    before it, so ranges are sorted apart from each other and each text is shuffled once. Equal ids are
    ordered by text, null ids come first, and null texts are empty. At most one id per range reaches the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    splits = [float("-inf"), *sorted({float(c) for c in cuts or [0]}), float("inf")]
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="part")
    rows = cut.transform(rows.withColumn("place", order)).drop("place")
    firsts = rows.groupBy("part").agg(F.min(F.struct("doc_id")).alias("first")).orderBy("part").collect()
    sent = [(r["part"], r["first"]["doc_id"], firsts[i - 1]["part"]) for i, r in enumerate(firsts)]
    sent = spark.createDataFrame(sent, "part double, doc_id long, before double")
    rows = (
        rows.alias("r")
        .join(
            F.broadcast(sent).alias("s"),
            (F.col("r.part") == F.col("s.part")) & F.col("r.doc_id").eqNullSafe(F.col("s.doc_id")),
            "left",
        )
        .select(
            "r.doc_id",
            "r.text",
            F.explode(
                F.when(F.col("before").isNull(), F.array(F.struct(F.col("r.part"), F.lit(False).alias("extra"))))
                .otherwise(
                    F.array(
                        F.struct(F.col("r.part"), F.lit(False).alias("extra")),
                        F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")),
                    )
                )
            ).alias("to"),
        )
        .select("doc_id", "text", "to.*")
    )
    following = Window.partitionBy("part").orderBy("extra", F.col("doc_id").asc_nulls_first(), "text")
    return rows.withColumn("next_text", F.lead("text").over(following)).filter(~F.col("extra")).drop("part", "extra")


RESULT = """doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,
    near_edited double, near_next double, positions array<int>"""


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_text, last = None, None
    for batch in released(batches):
        rows = []
        for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashes, positions = last if text == last_text else winnow(text)
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            edited_hashes, _ = winnow(edited)
            last_text, last = following, winnow(following)  # rows are sorted, so this is the next row's text
            rows.append(
                {
                    "doc_id": doc_id,
                    "n_chars": len(text),
                    "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                    "fingerprint": hashes.astype(">u4").tobytes().hex(),
                    "edited_fingerprint": edited_hashes.astype(">u4").tobytes().hex(),
                    "near_edited": likeness(hashes, edited_hashes),
                    "near_next": likeness(hashes, last[0]),
                    "positions": positions.astype(np.int32),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, SCHEMA)


SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
        ("positions", pa.list_(pa.int32())),
    ]
)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document, and compare them.

    A fingerprint is written as eight hexadecimal digits for each kept hash, in the order of the text.
    """
    docs = read_named(spark, data_dir, "documents", ["doc_id", "text"])
    return with_next_text(docs).mapInArrow(_fingerprint_batches, RESULT)
