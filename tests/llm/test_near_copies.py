"""A large group of near copies, most of them too far from each other to be linked, against all pairs compared."""

import numpy as np

from pricetide.llm.sketches import near_duplicates, shingle_set


def test_large_band_of_loose_copies(spark):
    """700 texts made up from one original, each with up to a fifth of its words replaced; more than one block of each kind."""
    rng = np.random.default_rng(4)
    original = [f"w{i}" for i in range(120)]
    texts = []
    for n in range(700):
        words = list(original)
        for place in rng.choice(120, size=int(rng.integers(0, 14)), replace=False):
            words[place] = f"own{n}x{place}"
        texts.append(" ".join(words))
    sets = [set(shingle_set(t, 2).tolist()) for t in texts]
    smallest = list(range(len(texts)))

    def top(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            common = len(x & y)
            if 100 * common >= 80 * (len(x) + len(y) - common):
                a, b = sorted((top(i), top(j)))
                smallest[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, words=2, percent=80).collect()}
    assert found == {i: top(i) for i in range(len(texts))}
    assert 100 < len(set(found.values())) < 700
