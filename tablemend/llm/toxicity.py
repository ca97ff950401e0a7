"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text, another on toxic text less the words that ordinary text uses too.
Each window of a text is compressed with the first alone and with both. Where the second makes it shorter by more than
chance, the window says something toxic. A logistic curve, fitted to labelled texts, turns these gains into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.language_id import remainder
from tablemend.sources.tables import read_named

#: About how many labelled texts of each class are learned from.
MOST_EXAMPLES = 8000
#: Bytes of a window, and of the dictionaries.
WINDOW, ORDINARY_SIZE, TOXIC_SIZE = 128, 32768, 512
#: The toxic dictionary learns words that so many toxic texts and such a share of them hold, so many times that of
#: ordinary texts. What only a few copies of one text say stays below the share.
LEAST_TEXTS, LEAST_SHARE, LEAST_LIFT = 5, 0.02, 20
#: Smaller gains are chance.
LEAST_GAIN = 3


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def windows(text: str) -> list[bytes]:
    """The lower-cased text in pieces of about WINDOW bytes, cut at spaces where there are any."""
    data = text.lower().encode()
    out, start = [], 0
    while start < len(data):
        stop = start + WINDOW
        if stop < len(data):
            space = data.rfind(b" ", start + WINDOW // 2, stop)
            stop = space if space > 0 else stop
        out.append(data[start:stop])
        start = stop
    return out


@lru_cache(maxsize=4)
def _compressor(content: bytes):
    import zstandard

    parameters = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=2,
        min_match=4,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=0,
        write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def features(text: str, ordinary: bytes, toxic: bytes) -> tuple[float, float, float]:
    """1, the largest gain of a window, and the logarithm of all gains above chance."""
    plain, other = _compressor(ordinary), _compressor(toxic)
    gains = [len(plain.compress(w)) - len(other.compress(w)) for w in windows(text)]
    return 1.0, float(max([0, *gains])), float(np.log1p(sum(g for g in gains if g >= LEAST_GAIN)))


def _less_ordinary(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """The toxic texts without words that mark no toxic text; those that keep none are left out."""
    counts = [Counter(w for t in texts for w in set(re.findall(r"\w+", t.lower()))) for texts in (toxic, ordinary)]
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    marking = {
        word
        for word, n in counts[0].items()
        if n >= least and n / len(toxic) >= LEAST_LIFT * (counts[1][word] + 1) / (len(ordinary) + 1)
    }
    kept = (" ".join(w for w in re.findall(r"\w+", t.lower()) if w in marking).encode() for t in toxic)
    return [k for k in kept if k]


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return b" ".join(samples)[-size:]


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a slight pull towards zero."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def learn(toxic: list[str], ordinary: list[str]) -> Model:
    """Build both dictionaries and fit the curve. Without examples of both classes every text gets a score near 0."""
    toxic, ordinary = sorted(toxic), sorted(ordinary)
    marking = _dictionary(TOXIC_SIZE, [s for s in _less_ordinary(toxic, ordinary) if len(s) >= 8])
    shared = _dictionary(ORDINARY_SIZE, [w for text in ordinary[:: max(1, len(ordinary) // 1000)] for w in windows(text)])
    # bytes that no text has take the place of the toxic dictionary, so that distances within both are the same
    plain, other = bytes([0xFF]) * (len(marking) + 8) + shared, marking + bytes([0xFF]) * 8 + shared
    if not toxic or not ordinary:
        return Model(plain, other, np.array([-5.0, 0.0, 0.0]))
    examples = [(t, 1) for t in toxic] + [(t, 0) for t in ordinary]
    x = np.array([features(t, plain, other) for t, _ in examples])
    return Model(plain, other, _fit(x, np.array([y for _, y in examples], float)))


def train(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks with 0 or 1.

    Of each class about ``most_examples`` documents are drawn by a hash of the id; only those reach the driver.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    rows = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for toxic, n in rows.items():
        share = F.when(F.col("toxic") == toxic, min(1.0, most_examples / n)).otherwise(share)
    drawn = marked.filter(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
    found = texts.select("toxic", "text").toPandas()
    return learn(found["text"][found["toxic"] == 1].tolist(), found["text"][found["toxic"] == 0].tolist())


def toxicity(text: Column, model: Model, spark: SparkSession) -> Column:
    """How likely each text is toxic, from 0 to 1; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ordinary, toxic, weights = shared.value
        for batch in texts:
            x = np.array([features(t or "", ordinary, toxic) for t in batch]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return F.pandas_udf(scores, "double")(text)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds: (doc_id, held_out, score, predicted)."""
    docs = read_named(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_named(spark, data_dir, "labels", ["doc_id", "toxic"])
    model = train(docs, labels.filter(remainder(5) != 0))
    scored = docs.select(
        "doc_id",
        F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"),
        toxicity(F.col("text"), model, spark).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
