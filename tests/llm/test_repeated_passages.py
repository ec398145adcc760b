"""Repeated passages against a plain table of every window's first document."""

from __future__ import annotations

import random
import re

import pytest

from touchline.llm.repeated_passages import remove_repeats
from touchline.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, window):
    first, split = {}, [(d, WORDS.findall(t or "")) for d, t in docs]
    for doc, w in split:
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, w in split:
        gone = set()
        for i in range(len(w) - window + 1) if doc is not None else ():
            if first[tuple(w[i : i + window])] < doc:
                gone.update(range(i, i + window))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def check(spark, docs, window):
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int")
    assert sorted(map(tuple, remove_repeats(frame, window).collect()), key=repr) == plain(docs, window)


@pytest.mark.parametrize("window", [3, 12, 50])
def test_made_up_texts(spark, window):
    rng = random.Random(window)
    passages = [" ".join(rng.choice("abcdefg") * rng.randint(1, 3) for _ in range(rng.randint(window - 1, 3 * window))) for _ in range(6)]
    docs = [(i, "\n ".join(rng.choice([*passages, "own" + str(i), "x y", "é"]) for _ in range(rng.randint(0, 5)))) for i in range(-40, 40)]
    docs += [(50, None), (51, ""), (52, " \t"), (53, "same " * 4000), (54, "same " * 200), (None, passages[0]), (55, passages[0]), (55, passages[0])]
    rng.shuffle(docs)
    check(spark, docs, window)


def test_empty_table(spark):
    check(spark, [], 50)


def test_whole_table(spark, odd_root):
    check(spark, [(r.doc_id, r.text) for r in read_table(spark, odd_root, "documents").collect()], 50)
