import random

import numpy as np

from panelrank.llm.ngram_join import cells, first_keys, link_sets, similar, similar_documents, size_classes, sketch


def shingles(text, n=3):
    words = (text or "").encode().lower().split()
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def components(sets, percent):
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: find(k) for k in keys}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1])] = [f"e{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
    return " ".join(words)


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    rows, doc_id = [], 0
    for length in [1, 2, 3, 8, 12, 20, 40, 90, 200, 600]:
        for _ in range(4):
            base = [f"w{rng.randrange(4000)}" for _ in range(length)]
            for _ in range(9):
                rows.append((doc_id, edited(rng, base, rng.randrange(max(1, length // 25) + 1))))
                doc_id += 1
    rows += [(doc_id, None), (doc_id + 1, ""), (doc_id + 2, " \n"), (doc_id + 3, rows[-1][1].upper())]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sets = {k: shingles(t) for k, t in rows}
    got = similar_documents(df).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == components(sets, 90)


def test_lower_similarity_matches_brute_force(spark):
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = []
    for length in [4, 5, 9, 15, 40, 90, 300]:
        for _ in range(5):
            base = [f"w{rng.randrange(4000)}" for _ in range(length)]
            for _ in range(8):
                text = edited(rng, base, rng.randrange(max(1, length // 30) + 1))
                rows.append((len(rows), f"{text} {passage}" if rng.random() < 0.3 else text))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    sets = {k: shingles(t, 5) for k, t in rows}
    got = similar_documents(df, n=5, percent=80).collect()
    assert {r.doc_id: r.component_id for r in got} == components(sets, 80)


def test_keys_grow_in_proportion_to_the_text():
    names = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 100_000).astype(np.uint64))
    classes = len(list(size_classes(len(names), 80)))
    assert len(first_keys(names, 80, np.zeros(1 << 18, dtype=np.uint64))) == classes * (len(names) // 5 + 1) and classes <= 2


def test_near_copies_of_repeated_versions_are_linked(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(500)]

    def changed(edits):
        words = list(base)
        for at in rng.sample(range(len(base)), edits):
            words[at] = f"e{rng.randrange(10**6)}"
        return " ".join(words)

    versions = [changed(6) for _ in range(12)]
    # Every partition starts with exact copies of the versions; a few end with a near copy of the base text.
    texts = [" ".join(base)]
    for part in range(12):
        texts += rng.sample(versions, len(versions)) + [changed(7)]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 13), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_documents(df).collect()}
    assert got == components({k: shingles(t) for k, t in rows}, 90)


def test_prefix_tree_finds_every_group():
    rng = np.random.default_rng(4)
    sets = {}
    for k in range(250):
        base = np.arange(60) if k % 2 else np.arange(1000, 1030)
        keep = rng.random(len(base)) > 0.08
        extra = rng.integers(2000, 2010, 2)
        sets[k] = np.unique(np.concatenate((base[keep], extra))).astype(np.uint64)
    for percent in (70, 80, 90):
        wanted = components({k: set(s.tolist()) for k, s in sets.items()}, percent)
        links = link_sets(list(sets.values()), percent)
        assert all(wanted[a] == wanted[b] for a, b in links)
        assert len(links) == len(sets) - len(set(wanted.values()))


def test_odd_tables(spark):
    rows = [(1, "a b c d", 1, "x"), (1, "a b c d", 1, "x"), (None, "a b c d", 2, "y"), (5, "A b  c\nd", 3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, cluster int, names string")
    assert sorted(tuple(r) for r in similar_documents(df).collect()) == [(1, 2, 1), (5, 2, 1)]
    assert similar_documents(df.limit(0)).count() == 0


def test_similar_sets_of_different_groups_share_a_cell():
    rng = np.random.default_rng(4)
    for percent in (60, 80, 90):
        sets = []
        for size in (1, 5, 40, 127, 130, 900):
            base = rng.integers(0, 2**64, size, dtype=np.uint64)
            for _ in range(12):
                new = rng.integers(0, 2**64, int(rng.integers(0, size // 5 + 2)), dtype=np.uint64)
                sets.append(np.unique(np.concatenate((base[len(new) // 2 :], new))))
        sets = sorted((s for s in sets if len(s)), key=len)
        groups = rng.integers(0, 20, len(sets))
        cell = cells([sketch(s) for s in sets], np.array([len(s) for s in sets]), groups, percent)
        for i, a in enumerate(sets):
            for j in range(i):
                if groups[i] != groups[j] and similar(a, sets[j], percent):
                    assert cell[i] == cell[j] >= 0
        assert len(set(cell)) >= 5  # unlike sets are kept apart
