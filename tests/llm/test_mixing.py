import random
from collections import Counter

from panelrank.llm.mixing import earliest_deadline_order, mix_sources, plan_blocks


def test_every_prefix_is_within_one_block_of_its_share():
    rng = random.Random(1)
    for sources in (1, 2, 5, 30):
        weights = {f"s{i}": rng.choice([1, 1, 2, 7, 40, 300]) for i in range(sources)}
        total, seen = sum(weights.values()), Counter()
        for slot, source in enumerate(earliest_deadline_order(weights), 1):
            seen[source] += 1
            assert all(abs(seen[s] * total - w * slot) < total for s, w in weights.items())
        assert seen == weights


def test_plan_places_every_block_once():
    blocks, weights = {"a": 70, "b": 9, "c": 0, "d": 333}, {"a": 5, "b": 3, "c": 2, "d": 1}
    slots = []
    for p in plan_blocks(blocks, weights):
        n = len(p["slots"])
        slots += [p["start"] + i // n * p["cycle"] + p["slots"][i % n] for i in range(p["last"] - p["first"] + 1)]
    assert sorted(slots) == list(range(sum(blocks.values())))


def test_rows_are_kept_and_mixed(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 4}", "x", 5) for i in range(3000)] + [(7, None, None, 1), (None, None, "y", 2), (3, "s3", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, start string, block int").repartition(4)
    got = mix_sources(docs, {"big": 2, "s0": 1, "s1": 1}, block_rows=10).collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((i, s) for i, s, *_ in rows)
    assert len({r.position for r in got}) == len(rows)
    first = Counter(r.source for r in got if r.position < 600)
    assert 180 <= first["big"] <= 220
    assert mix_sources(docs.limit(0)).count() == 0
