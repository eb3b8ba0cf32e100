import random
from hashlib import sha256

from panelrank.llm.substring_dedup import remove_repeats, with_digest


def brute_force(rows, window=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        drop = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                drop[i : i + window] = [True] * window
            seen.add(key)
        kept = [w for w, d in zip(words, drop) if not d]
        out[doc_id] = (len(words), sum(drop), sha256(b" ".join(kept)).hexdigest())
    return out


def check(spark, rows, parts=3):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in with_digest(remove_repeats(df)).collect()}
    assert got == brute_force(rows)
    return got


def make_text(rng, n, vocabulary=300):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n))


def test_matches_brute_force_on_copies_passages_and_runs(spark):
    rng = random.Random(5)
    passage, line = make_text(rng, 70), make_text(rng, 25)
    rows = [(i, make_text(rng, rng.choice([0, 5, 19, 20, 21, 60, 300]))) for i in range(60)]
    rows += [(100 + i, f"{make_text(rng, 30)} {passage} {make_text(rng, 15)}") for i in range(20)]
    rows += [(200 + i, f"{line}\n{make_text(rng, 8)}\n{line}") for i in range(20)]
    rows += [(300 + i, rows[i * 2][1]) for i in range(30)]
    rows += [(400 + i, "ha " * (15 + i)) for i in range(12)]
    rows += [(500 + i, "ab cd " * (8 + i) + make_text(rng, 10)) for i in range(8)]
    near = make_text(rng, 400).split()
    for i in range(15):
        changed = list(near)
        changed[rng.randrange(400)] = f"x{i}"
        rows.append((600 + i, " ".join(changed)))
    got = check(spark, rows)
    assert sum(removed for _, removed, _ in got.values()) > 5000


def test_small_vocabulary_has_repeats_everywhere(spark):
    rng = random.Random(8)
    check(spark, [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(15, 90)))) for i in range(120)], parts=5)


def test_odd_rows(spark):
    long_text = make_text(random.Random(2), 30000, 5000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, long_text), (9, long_text + " end"), (7, "é x " * 25)]
    check(spark, rows)
    clashing = spark.createDataFrame([(1, "a " * 30, "x", 3)] * 2 + [(None, "b", "y", 4)], "doc_id long, text string, name string, first int")
    assert [tuple(r)[:3] for r in remove_repeats(clashing).collect()] == [(1, 30, 29)]
    assert remove_repeats(clashing.limit(0)).count() == 0


def test_kept_text_is_returned_with_its_lines(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, f"one\n{passage}\n"), (2, f"two  lines\n\n{passage}\nand an\nend"), (3, f"one {passage}"), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in remove_repeats(df).collect()}
    assert kept == {1: rows[0][1], 2: "two  lines\n\nand an\nend", 3: "", 4: None}
