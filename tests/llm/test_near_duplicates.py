import random
import re
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.llm import simhash
from shoplake.llm.components import connected


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def groups_by_all_pairs(values, max_bits):
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_fingerprints(odd_rows):
    for _, text in odd_rows:
        assert simhash.simhash((text or "").encode()) == plain_simhash(text)


def clustered(rng, clusters, size, bits):
    """Fingerprints in clusters around random centres, each with up to ``bits`` bits changed."""
    values = set()
    for _ in range(clusters):
        centre = rng.getrandbits(64)
        for _ in range(size):
            value = centre
            for _ in range(rng.randrange(bits + 1)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    return sorted(values)


def test_neighbours_in_one_node():
    values = clustered(random.Random(3), 12, 60, 5)
    gray = lambda v: reduce(int.__xor__, (v >> i for i in range(64)))
    ordered = np.array(sorted(values, key=gray), np.uint64)
    linked, to = simhash.neighbours(ordered, 2)
    root = {int(v): int(v) for v in ordered}
    for a, b in zip(ordered[linked].tolist(), ordered[to].tolist()):
        root[a] = b
    expected = groups_by_all_pairs(values, 2)
    parts = lambda groups: {frozenset(v for v in groups if groups[v] == r) for r in groups.values()}
    assert parts(root) == parts(expected)


@pytest.mark.parametrize("node_rows", [4096, 20])
def test_links_join_what_all_pairs_join(spark, node_rows):
    values = [v - (1 << 64) if v >> 63 else v for v in [0, 1, (1 << 64) - 1, *clustered(random.Random(5), 8, 40, 4)]]
    distinct = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    found = {r.node: r.root for r in connected(simhash.near_links(distinct, 2, node_rows)).collect()}
    expected = groups_by_all_pairs([v & (1 << 64) - 1 for v in set(values)], 2)
    parts = lambda groups: {frozenset(v & (1 << 64) - 1 for v in groups if groups[v] == r) for r in groups.values()}
    assert parts(found) == {part for part in parts(expected) if len(part) > 1}


def test_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000)]
    links = spark.createDataFrame(random.Random(1).sample(chain, len(chain)), "a long, b long")
    found = {r.node: r.root for r in connected(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1400)}}


def test_near_duplicates(spark, table, odd_rows):
    rows = simhash.near_duplicates(table(odd_rows)).collect()
    assert len(rows) == len(odd_rows)
    prints = {}
    for i, text in odd_rows:
        prints.setdefault(plain_simhash(text), []).append(i)
    expected = groups_by_all_pairs(list(prints), 2)
    for r in rows:
        mine = [i for value, ids in prints.items() if expected[value] == expected[r.fingerprint & (1 << 64) - 1] for i in ids]
        assert r.component_id == min((i for i in mine if i is not None), default=None)
    assert simhash.near_duplicates(table([])).count() == 0


def test_gray_rank(spark):
    codes = [i ^ i >> 1 for i in range(64)]
    rows = spark.createDataFrame([(c,) for c in codes], "c long").select(simhash.gray_rank(F.col("c")).alias("r"))
    assert [r.r for r in rows.collect()] == list(range(64))


def test_one_document_of_each_group_stays(table, odd_rows):
    found = simhash.near_duplicates(table(odd_rows)).collect()
    kept = simhash.drop_near_duplicates(table(odd_rows))
    assert kept.columns == table([]).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(
        str(i) for i in {r.root: r.component_id for r in found}.values())
