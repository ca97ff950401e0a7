"""License scans: notice phrases and identifier tags.

One Aho-Corasick automaton finds all phrases in a pass over the text's words. Where a text carries an
``SPDX-License-Identifier`` tag, the expression after it is read with a shunting-yard parser, so that "a OR b" offers
a choice, "a AND b" binds to both, and "a WITH x" is license a with exception x.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.words import NOT_ALPHANUMERIC
from tablemend.sources.tables import read_named

#: Label of each phrase that always counts.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases of common notices.
MORE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I | re.A)
PART = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
#: Combinations of alternatives that are written out.
MOST_WAYS = 1000
BINDS = {"or": 1, "and": 2, "with": 3}
#: Bytes other than words' become spaces, A-Z become small.
FOLD = bytes(
    0x20 if b in NOT_ALPHANUMERIC else b + 0x20 if 0x41 <= b <= 0x5A else b for b in range(256)
)


def read_expression(text: str) -> tuple[set[str], list[frozenset[str]]] | None:
    """All licenses in a license expression and the ways to satisfy it, each a set of licenses that bind together.

    None if it is malformed. Names are lower-cased. Trailing text that does not continue the expression, such as a
    closing comment mark, is ignored. An expression with more than ``MOST_WAYS`` combinations stays one way, as written.
    """
    names: list[set[str]] = []
    values: list[dict[frozenset[str], None] | None] = []
    operators: list[str] = []
    written: list[str] = []

    def apply(operator: str) -> bool:
        if len(values) < 2 or operator == "(":
            return False
        right, left = values.pop(), values.pop()
        more = names.pop()
        if operator == "with":
            if len(more) > 1 and len(names[-1]) * len(more) > MOST_WAYS:  # an exception is a single name
                return False
            names[-1] = {f"{a} with {b}" for a in names[-1] for b in more}
        else:
            names[-1] |= more
        if left is None or right is None or operator != "or" and len(left) * len(right) > MOST_WAYS:
            values.append(None)
        elif operator == "or":
            left |= right
            values.append(left)
        elif operator == "and":
            values.append(dict.fromkeys(a | b for a in left for b in right))
        else:
            values.append(dict.fromkeys(frozenset(f"{a} with {b}" for a in x for b in y) for x in left for y in right))
        return True

    expects_name = True
    for part in PART.findall(text.lower()):
        if part == "(":
            if not expects_name:
                break
            operators.append(part)
        elif part == ")":
            if expects_name or "(" not in operators:
                break
            while operators[-1] != "(":
                if not apply(operators.pop()):
                    return None
            operators.pop()
        elif part in BINDS:
            if expects_name:
                return None
            while operators and operators[-1] != "(" and BINDS[operators[-1]] >= BINDS[part]:
                if not apply(operators.pop()):
                    return None
            operators.append(part)
            expects_name = True
        else:
            if not expects_name:
                break
            values.append({frozenset([part]): None})
            names.append({part})
            expects_name = False
        written.append(part)
    while operators:
        if not apply(operators.pop()):
            return None
    if len(values) != 1 or expects_name:
        return None
    return names[0], [frozenset([" ".join(written)])] if values[0] is None else list(values[0])


def parse_expression(text: str) -> list[frozenset[str]] | None:
    """The ways to satisfy a license expression; None if it is malformed."""
    found = read_expression(text)
    return found and found[1]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in {**MORE_PHRASES, **BASE_PHRASES}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> dict:
    """License evidence in one text.

    ``places`` are (phrase, first word) pairs in text order, ``expressions`` the parsed tags, ``names`` the
    licenses in them and ``n_words`` the number of words: runs of letters, digits and anything outside ASCII.
    """
    words = text.encode().translate(FOLD).split(b" ")
    words = [w for w in words if w]
    joined = f" {b' '.join(words).decode()} "
    places, counted, at = [], 0, 0
    for end, phrase in _automaton().iter(joined):
        start = end - len(phrase) - 1
        places.append((start, phrase))
    ordered = []
    for start, phrase in sorted(places):
        counted += joined.count(" ", at, start)
        at = start
        ordered.append((phrase, counted))
    tags = TAG.findall(text) if "-" in text and "icense" in text.lower() else []
    expressions = [e for t in tags if (e := read_expression(t)) is not None]
    return {
        "n_words": len(words),
        "places": ordered,
        "expressions": [ways for _, ways in expressions],
        "names": set().union(*(names for names, _ in expressions)),
    }


RESULT = """n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,
    score double, choices array<string>"""


def license_evidence(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Licenses named in each text.

    ``labels`` are those of the phrases and of the tags' expressions, ``choices`` the alternatives that tags offer.
    ``score`` is the certainty that a license applies: each place leaves a half of the doubt, each valid tag a tenth.
    """
    for batch in texts:
        rows = []
        for text in batch:
            found = scan_text(text)
            base = [(p, at) for p, at in found["places"] if p in BASE_PHRASES]
            choices = [" and ".join(sorted(way)) for e in found["expressions"] for way in e]
            labels = {{**MORE_PHRASES, **BASE_PHRASES}[p] for p, _ in found["places"]}
            labels |= found["names"]
            rows.append(
                (
                    found["n_words"],
                    len(base),
                    min((at for _, at in base), default=None),
                    max((at for _, at in base), default=None),
                    ",".join(sorted({BASE_PHRASES[p] for p, _ in base})),
                    ",".join(sorted(labels)),
                    1 - 0.5 ** len(found["places"]) * 0.1 ** len(found["expressions"]),
                    choices,
                )
            )
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(",")])
        yield frame.astype({"first_word": "Int64", "last_word": "Int64"})


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license evidence of every document; a null text counts as empty and has none."""
    docs = read_named(spark, data_dir, "documents", ["doc_id", "text"])
    evidence = F.pandas_udf(license_evidence, RESULT)
    return docs.select("doc_id", evidence(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
