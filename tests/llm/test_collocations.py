import random
import re
from collections import Counter

from panelrank.llm.collocations import mine_collocations


def brute_force(rows, min_count, top):
    words, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, 6):
                counts.update((lang, tuple(found[i : i + n])) for i in range(len(found) - n + 1))
    frequent = {k: a for k, a in counts.items() if a >= min_count and 2 <= len(k[1]) <= 4}
    out = {}
    for (lang, p), a in frequent.items():
        cuts = [(2000000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        longer = [b for (other, q), b in frequent.items() if other == lang and len(q) > len(p)
                  and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if not any(100 * b >= 80 * a for b in longer):
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {
        (lang, rank, p.decode(), -a, left, right, words[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)
    }


def test_collocations_match_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["The", "new", "York", "ÉTÉ", "été", "a b", "x\u0085", "z"]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randrange(40)):
            parts.append(rng.choice([*vocabulary, "new york times", "as well  as"]))
            parts.append(rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "\r\n", "  "]))
        rows.append((rng.choice(["en", "fr", None]), "".join(parts)))
    rows += [("en", None), ("de", ""), (None, " . "), ("es", "z " * 50), *rows[:10]]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, name string").repartition(5)
    for top in (5, 2000):
        wanted = brute_force(rows, 6, top)
        assert {tuple(r) for r in mine_collocations(df, 6, top).collect()} == wanted and len(wanted) > 10


def test_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "lang string, text string")
    result = mine_collocations(df)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and result.count() == 0
