import random

from panelrank.llm.language_id import identify_languages, learn_dictionaries

SYLLABLES = {"aa": ["ka", "lo", "min", "tu", "ra"], "bb": ["sch", "ein", "ung", "ver", "ö"], "cc": ["tion", "qu", "eau", "é", "les"]}


def sentence(rng, lang, words):
    """Made-up words from one language's syllables."""
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, lang, sentence(rng, lang, rng.randrange(8, 60))) for i, lang in enumerate(sorted(SYLLABLES) * 80)]
    odd = [(1000, None, None), (1001, "aa", ""), (1002, "aa", "12 + 3 ½ _"), (1003, "bb", sentence(rng, "bb", 20000)),
           (1004, None, sentence(rng, "cc", 30)), (1004, None, None)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, lang string, text string, sizes int").repartition(4)
    dictionaries = learn_dictionaries(df.where("doc_id % 2 = 0 AND doc_id < 1000"))
    assert sorted(dictionaries) == sorted(SYLLABLES) and all(len(d) < 250_000 for d in dictionaries.values())
    got = identify_languages(df, dictionaries).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got if r.doc_id != 1004}
    held_out = [lang == by_id[i].lang_pred for i, lang, _ in rows if i % 2]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 and not by_id[i].certain for i in (1000, 1001, 1002))
    assert by_id[1003].lang_pred == "bb" and by_id[1003].certain
    assert sorted(r.lang_pred for r in got if r.doc_id == 1004) == ["cc", "und"]


def test_mixed_texts_are_not_certain(spark):
    rng = random.Random(3)
    labelled = spark.createDataFrame([(lang, sentence(rng, lang, 40)) for lang in ("aa", "bb") for _ in range(60)], "lang string, text string")
    dictionaries = learn_dictionaries(labelled)
    both = " ".join(sentence(rng, lang, 1) for _ in range(200) for lang in ("aa", "bb"))
    df = spark.createDataFrame([(1, both), (2, sentence(rng, "aa", 200))], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(df, dictionaries, margin=0.1).collect()}
    assert got[2].certain and not got[1].certain and got[1].score < got[2].score


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert learn_dictionaries(empty) == {}
    df = spark.createDataFrame([(1, "hello")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(df, {}).collect()] == [(1, "und", 0.0, False)]
    assert identify_languages(df.limit(0), {"aa": b"hello"}).count() == 0
