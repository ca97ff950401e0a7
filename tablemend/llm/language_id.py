"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are folded first: letters are lower-cased and everything else becomes a space, so that digits, punctuation and
capitals say nothing about the language. A text's n-gram counts are added up against a matrix of log probabilities,
which has one row for each language and ``BUCKETS`` columns and goes to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.words import BASE, released
from tablemend.functions.names import fresh_names
from tablemend.sources.tables import read_named

SIZES = (1, 2, 3)
BUCKETS = 1 << 16
#: About how many documents of each language are learned from; fewer if there are fewer.
MOST_EXAMPLES = 4000
#: Characters handled at once.
BLOCK = 1 << 20
UNKNOWN = "und"
SPACE = 32


class Model(NamedTuple):
    """``log_odds[i]`` are the log probabilities of the n-gram buckets in ``languages[i]``."""

    languages: list[str]
    log_odds: np.ndarray
    log_prior: np.ndarray


@lru_cache(maxsize=1)
def _folded_points() -> np.ndarray:
    """For each code point its small letter, or a space if it is no letter."""
    out = np.full(0x110000, SPACE, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            small = letter.lower()
            out[point] = ord(small) if len(small) == 1 else point
    return out


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the folded text that hold a letter, in blocks."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    reach = max(SIZES) - 1
    for start in range(0, len(points), BLOCK):
        folded = _folded_points()[points[start : start + BLOCK + reach]]
        padded = np.concatenate((folded, np.full(reach, SPACE, np.uint32))).astype(np.uint64)
        n = min(BLOCK, len(folded))
        value, letters = np.zeros(n, np.uint64), np.zeros(n, bool)
        for size in range(1, reach + 2):
            value = value * np.uint64(BASE) + padded[size - 1 : size - 1 + n] + np.uint64(size)
            letters |= padded[size - 1 : size - 1 + n] != SPACE
            if size in SIZES:
                mixed = (value ^ (value >> np.uint64(31))) * np.uint64(BASE)
                yield (mixed >> np.uint64(48))[letters].astype(np.int64) % BUCKETS


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in released(batches):
        for language, text in zip(batch["lang"], batch["text"], strict=True):
            total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
            for buckets in ngram_buckets(text):
                total += np.bincount(buckets, minlength=BUCKETS)
    for language, total in counts.items():
        at = np.flatnonzero(total)
        yield pd.DataFrame({"lang": language, "bucket": at, "n": total[at]})


def train(examples: DataFrame, most_examples: int = MOST_EXAMPLES) -> Model:
    """Learn from ``examples`` (doc_id, text, lang); rows without text or language are ignored.

    Languages with more than ``most_examples`` rows are sampled by a hash of the id. At most ``BUCKETS`` counts for
    each language reach the driver.
    """
    known = examples.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not rows:
        return Model([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    languages = sorted(rows)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, most_examples / rows[k]))])
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    counted = (
        known.filter(drawn)
        .select("text", "lang")
        .mapInPandas(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((len(languages), BUCKETS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, counted["lang"]), counted["bucket"]), counted["n"])
    prior = np.array([rows[k] for k in languages], float)
    log_odds = np.log(counts / counts.sum(axis=1, keepdims=True))
    return Model(languages, log_odds.astype(np.float32), np.log(prior / prior.sum()))


def language_of(text: str | None, model: Model) -> tuple[str, float]:
    """The likeliest language and its probability; ``und`` and 0 for a text without letters or an empty model."""
    totals, grams = model.log_prior.copy(), 0
    for buckets in ngram_buckets(text or ""):
        grams += len(buckets)
        if len(buckets) > BUCKETS:
            totals += model.log_odds @ np.bincount(buckets, minlength=BUCKETS)
        else:
            totals += model.log_odds[:, buckets].sum(axis=1, dtype=np.float64)
    if not grams or not model.languages:
        return UNKNOWN, 0.0
    odds = np.exp(totals - totals.max())
    return model.languages[int(odds.argmax())], float(odds.max() / odds.sum())


def predict(text: Column, model: Model, spark: SparkSession) -> Column:
    """A struct (lang_pred, score) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    def languages(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in released(texts):
            yield pd.DataFrame([language_of(t, shared.value) for t in batch], columns=["lang_pred", "score"])

    return F.pandas_udf(languages, "lang_pred string, score double")(text)


def remainder(divisor: int) -> Column:
    """The checksum of a document's id, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds: (doc_id, held_out, lang_pred, score)."""
    docs = read_named(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model, spark).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no letters; a missing language is filled with the one predicted.

    All other columns stay as they are, whatever their names.
    """
    model = train(docs)
    (name,) = fresh_names(docs.columns, "_found", 1)
    found = docs.withColumn(name, predict(F.col("text"), model, docs.sparkSession))
    kept = found.filter((F.col(f"{name}.lang_pred") != UNKNOWN) | F.lit(not model.languages))
    return kept.withColumn("lang", F.coalesce("lang", f"{name}.lang_pred")).drop(name)
