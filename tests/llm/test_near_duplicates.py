"""Near duplicates against the similarity of every pair of texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from touchline.llm.near_duplicates import near_duplicates
from touchline.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain(docs):
    sets = {d: shingles(t) for d, t in docs}
    holders = defaultdict(list)
    for doc, own in sets.items():
        for s in own:
            holders[s].append(doc)
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for doc, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for other in holders[s]:
                if other < doc:
                    shared[other] += 1
        for other, n in shared.items():
            if 100 * n >= 75 * (len(own) + len(sets[other]) - n):
                a, b = sorted((find(doc), find(other)))
                root[b] = a
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def check(spark, docs):
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, band int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert found == plain(docs)


def test_made_up_texts(spark):
    rng = random.Random(5)
    docs = [(-3, None), (-2, ""), (-1, " \n"), (0, "a B"), (1, "A  b"), (2, "a b c"), (3, "a b c d e"), (4, "A b\tc d e"), (5, "a " * 30000), (6, "a " * 9)]
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    for i in range(10, 400):  # a drifting chain: far copies link only through others
        if i % 40 == 0:
            base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 300))]
        base[rng.randrange(len(base))] = f"n{i}"
        docs.append((i, " ".join(base)))
    rng.shuffle(docs)
    check(spark, docs)


def test_empty_table(spark):
    check(spark, [])


def test_whole_table(spark, odd_root):
    check(spark, [(r.doc_id, r.text) for r in read_table(spark, odd_root, "documents").collect()])
