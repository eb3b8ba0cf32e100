import random
import re
from hashlib import sha256

from panelrank.llm.personal_data import KINDS, emails, find_personal_data, known_spans, passes_luhn

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_fast_search_equals_the_plain_patterns():
    rng = random.Random(9)
    for _ in range(4000):
        text = "".join(rng.choice("ab@@..1 _-é9") for _ in range(rng.randrange(60)))
        assert list(emails(text)) == [m.span() for m in EMAIL.finditer(text)]
        ips = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [(a, b) for k, a, b in known_spans(text) if k == 1] == ips
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert not known_spans("9" * 200000 + "a" * 200000)


def test_patterns_discover_unseen_identifiers(spark):
    # All contact data below is made up for this test.
    rows = [(i, f"é write to user{i}@mail.example.com today and +1 (200) 555-{1000 + i} now") for i in range(30)]
    rows += [(100, "please write to robot7731@intranet today"), (101, "they said 88123 yesterday"), (102, None), (103, ""),
             (104, "card 4111 1111 1111 1111 from 10.0.0.1, not 10.0.0.300")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kind string").repartition(3)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert got[100].spans == "email:16:34" and got[100].n_email == 0 and got[100].base_sha256 == sha256(b"").hexdigest()
    assert got[101].spans == got[102].spans == got[103].spans == ""
    assert got[104].spans == "ip:30:38,card:5:24" and tuple(got[104])[1:5] == (0, 1, 1, 0)
    for doc_id, text in rows[:30]:
        spans = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in known_spans(text))
        assert got[doc_id].spans == spans and got[doc_id].base_sha256 == sha256(spans.encode()).hexdigest()
        assert got[doc_id].n_email == got[doc_id].n_phone == 1
    assert find_personal_data(docs.limit(0)).count() == 0


def test_half_of_the_identifiers_may_have_an_unseen_form(spark):
    # All numbers and names below are made up for this test.
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(i, f"{word()} {word()} my phone: +49 30 {5550000 + i} {word()}") for i in range(70)]
    rows += [(100 + i, f"{word()} {word()} my phone: 030 555 {2000 + i}, {word()}") for i in range(70)]
    clean = [(200 + i, f"{word()} {word()} {10000 + i} {word()} {word()}") for i in range(100)]
    # The same few years turn up everywhere, now and then after the telling words too.
    clean += [(300 + i, f"{word()} {word()} {1990 + i % 9} {word()}") for i in range(100)]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    unseen = [got[i].spans for i, _ in rows if 100 <= i]
    assert sum(s == "phone:22:34" for s in unseen) >= 0.9 * len(unseen)
    assert not any(got[i].spans for i, _ in clean)
