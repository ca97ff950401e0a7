"""Find known words that are one typing error away, without comparing all pairs.

Two words that differ in one character are equal once it is deleted at that place in both. A word with one character more
is equal to the other once that is deleted. So each word is indexed by what is left after deleting any one character, and
matches are found by one equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.names import qcol


def _marks(word: str, shorter: str, same: str) -> Column:
    """The word itself marked ``same``; each remainder marked ``shorter``, and marked with the place of the deletion."""
    w = qcol(word)
    places = F.when(F.length(w) > 0, F.sequence(F.lit(1), F.length(w))).otherwise(F.array().cast("array<int>"))

    def rest(i: Column) -> Column:
        return F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1))

    replaced = F.transform(places, lambda i: F.concat(i.cast("string"), F.lit(":"), rest(i)))
    return F.concat(F.array(F.concat(F.lit(same), w)), F.transform(places, lambda i: F.concat(F.lit(shorter), rest(i))), replaced)


def one_error_away(words: DataFrame, known: DataFrame, column: str) -> DataFrame:
    """(``column``, candidate): each pair of a word and a known word that one insertion, deletion or replacement turns it into.

    Characters are Unicode code points and compare exactly. NULLs match nothing; repeated words are taken once. The index
    has about two rows for each character of the known words, which Spark doesn't foresee, so it is told not to broadcast them.
    """
    given = words.select(column).distinct().select(column, F.explode(_marks(column, "-", "+")).alias("__mark"))
    # by a fixed number of tasks, as Spark would merge those of short words before the index multiplies them
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = known.select(qcol(column).alias("candidate")).distinct().repartition(tasks, "candidate")
    index = index.select("candidate", F.explode(_marks("candidate", "+", "-")).alias("__mark"))
    pairs = given.join(index.hint("merge"), "__mark").filter(qcol(column) != F.col("candidate"))
    return pairs.select(column, "candidate").distinct()
