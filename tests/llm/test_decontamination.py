import random

from panelrank.llm.decontamination import ItemIndex, find_benchmark_items, terms


def make_items(rng, count):
    rare = [f"r{i}" for i in range(400)]
    common = ["the", "of", "and", "in", "to"]
    return [(i, " ".join(rng.choice(common if rng.random() < 0.4 else rare) for _ in range(rng.randrange(6, 40)))) for i in range(count)]


def test_search_finds_exactly_the_items_above_the_threshold():
    rng = random.Random(1)
    items = make_items(rng, 150)
    for threshold in (0.1, 0.3, 0.6):
        index = ItemIndex(items, threshold)
        for _ in range(60):
            passage = {w for _, t in rng.sample(items, 3) for w in terms(t.encode()) if rng.random() < 0.7}
            scores = {i: sum(dict(index.postings[t]).get(i, 0) for t in passage if t in index.postings) for i in range(len(items))}
            assert {i for i, _ in index.search(passage)} == {i for i, s in scores.items() if s >= threshold - 1e-9}


def test_planted_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(2)
    items = make_items(rng, 60) + [(60, "What is the capital of r1 r2? It is r3."), (61, None), (62, " ")]
    filler = lambda n: " ".join(rng.choice(["the", "of", "and", f"z{rng.randrange(9999)}"]) for _ in range(n))
    rows, planted = [], set()
    for i in range(200):
        text = filler(rng.randrange(0, 400))
        if i % 4 == 0:
            item_id, item = items[rng.randrange(61)]
            words = item.split()
            if i % 8 == 0 and len(words) > 20:
                words[3] = "changed"
            text = f"{text} {' '.join(words).upper()}, {filler(rng.randrange(100))}"
            planted.add((i, item_id))
        rows.append((i, text))
    rows += [(900, None), (None, items[0][1]), (901, "")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()} == planted
    # Beside a very long item, a short one must still stand together in the text.
    short, pairs = "k0 k1 k2 k3 k4 k5 k6 k7 k8 k9 k10 k11", [f"k{i} k{i + 1}" for i in range(11)]
    both = spark.createDataFrame([(1, short), (2, " ".join(f"long{i}" for i in range(1500)))], "item_id long, text string")
    texts = [(1, " ".join(f"{p} {filler(60)}" for p in pairs)), (2, f"{filler(700)} {short} {filler(900)}")]
    scattered = spark.createDataFrame(texts, "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_benchmark_items(scattered, both).collect()] == [(2, 1)]
    question_only = spark.createDataFrame([(1, "what is the capital of r1 r2")], "doc_id long, text string")
    assert find_benchmark_items(question_only, benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
