import random

import pytest

from shoplake.llm.mixing import mix_sources, take_mix


def plain_targets(sizes, weights=(5, 2, 1), passes=3):
    """Share out the total, stop sources at their limit, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        share = (total - sum(fixed.values())) / max(sum(weight[s] for s in free), 1)
        above = {s: passes * sizes[s] for s in free if share * weight[s] > passes * sizes[s]}
        if not above:
            return {**fixed, **{s: share * weight[s] for s in free}}
        fixed |= above


def test_targets_and_taken_words(table):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), None, rng.choice(["a", "b", "b", "b", "c", "é", None])) for i in range(900)]
    rows += [(2000 + i, "tiny one", None, "small") for i in range(3)] + [(3000, "", None, "empty"), (3001, None, None, "a")]
    found = mix_sources(table(rows)).collect()
    assert len(found) == len(rows)
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        assert 0 <= r.copies <= 3
    expected = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 61 for s in sizes)
    assert sum(taken.values()) <= sum(sizes.values())
    key = lambda r: (r.doc_id, r.copies, r.finish)
    assert sorted(map(key, mix_sources(table(rows).repartition(7)).collect()), key=str) == sorted(map(key, found), key=str)


def test_odd_rows(table, odd_rows):
    assert len(mix_sources(table(odd_rows)).collect()) == len(odd_rows)
    assert mix_sources(table([])).count() == 0
    assert [r.copies for r in mix_sources(table([(1, None), (2, " ")])).collect()] == [0, 0]


def test_taking_the_mix(table, odd_rows):
    rows = [(i, f"word {i} " * (i % 5 + 1), None, "abc"[i % 3]) for i in range(60)] + odd_rows
    mix = mix_sources(table(rows))
    expected = sorted(str(r.doc_id) for r in mix.collect() for _ in range(r.copies))
    assert sorted(str(r.doc_id) for r in take_mix(table(rows), mix).collect()) == expected
    assert take_mix(table(rows), mix).columns == table(rows).columns


def test_copies_lie_apart_in_order_of_finish_times(table):
    """One small source, taken three times over, among a large one."""
    rows = [(i, f"word {i}", None, "a") for i in range(20)] + [(100 + i, f"text {i}", None, "b") for i in range(300)]
    mix = mix_sources(table(rows))
    known = {r.doc_id: (r.finish, r.source_size / r.target, r.copies) for r in mix.collect()}
    taken = [r.doc_id for r in take_mix(table(rows), mix).collect()]
    assert all(copies == 3 for i, (_, _, copies) in known.items() if i < 100)
    assert len(taken) == sum(copies for *_, copies in known.values())
    times = [known[i][0] + taken[:at].count(i) * known[i][1] for at, i in enumerate(taken)]
    assert all(b > a - 1e-9 for a, b in zip(times, times[1:]))
    places = {i: [at for at, j in enumerate(taken) if i == j] for i in range(20)}
    assert min(b - a for own in places.values() for a, b in zip(own, own[1:])) > 50
