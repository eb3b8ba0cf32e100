import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelrank.llm.quality_rules import binomial_tail, judge


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_a_plain_version_and_good_documents_stay(spark):
    rng = random.Random(6)
    sentence = lambda n: " ".join(f"wörd{rng.randrange(900)}" for _ in range(n))
    rows = [(i, sentence(rng.randrange(10, 80)), "en" if i % 3 else "de", None) for i in range(1500)]
    rows += [(2000 + i, " ".join(w + "###" for w in sentence(40).split()), "en", None) for i in range(300)]
    rows += [(3000 + i, f"{(line := sentence(9))}\n{sentence(30)}\n{line}\n\n \n", "de", None) for i in range(40)]
    rows += [(4000 + i, "a b " * i, None, None) for i in range(14)]
    rows += [(5000, None, "en", None), (5001, "", "en", None), (5002, "\n \x0b", "xx", None), (5003, "x" * 300000, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    labels = spark.createDataFrame([(i, int(i < 2000), 0) for i, *_ in rows if i < 3000], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in judge(docs, labels).collect()}
    assert {k: tuple(r)[1:7] for k, r in got.items()} == {i: counted(t) for i, t, *_ in rows}
    assert all(got[i].kept for i, *_ in rows if i < 2000 and not got[i].base_failed)
    assert not any(got[2000 + i].kept for i in range(300))
    unlabelled = judge(docs, labels.limit(0))
    assert unlabelled.where("kept = base_failed").count() == 0
    assert judge(docs.limit(0), labels).count() == 0


def test_small_languages_share_a_cutoff_unless_their_good_documents_exceed_it(spark):
    plain = " ".join(f"w{i}" for i in range(40))
    marked = " ".join(f"w{i}#" for i in range(40))
    rows = [(i, plain, ["de", "fr", "es"][i % 3]) for i in range(2400)]
    rows += [(2400, marked, "xx")]  # a language that writes so
    rows += [(3000, marked, "de"), (3001, marked, "fr"), (3002, marked, "it"), (3003, marked, "xx"), (3004, plain, "it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, *_ in rows if i < 3000], "doc_id long, quality int")
    kept = {r.doc_id for r in judge(docs, labels).where("kept").collect()}
    assert {i for i, *_ in rows} - kept == {3000, 3001, 3002}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 200), (9, 1000), (40, 5000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p"))
    for k, n, p in rows.collect():
        assert math.isclose(p, sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)), rel_tol=1e-9)
