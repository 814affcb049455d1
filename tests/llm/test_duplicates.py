import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus import documents, odd_tables, texts

from haulage.llm import exact_dedup, simhash


def test_gap_coding_round_trip():
    rng = np.random.default_rng(3)
    for n, bits in ((0, 40), (1, 64), (2, 3), (5_000, 24), (5_000, 64)):
        values = np.unique(rng.integers(0, 2**bits, n, dtype=np.uint64, endpoint=bits < 64))
        coded = exact_dedup.rice_encode(values)
        assert np.array_equal(exact_dedup.rice_decode(coded), values)
    dense = np.unique(rng.integers(0, 2**24, 100_000, dtype=np.uint64))
    assert len(exact_dedup.rice_encode(dense)) < 1.3 * len(dense)  # about ten bits each, not 64


def test_exact_groups_match_a_dictionary(spark):
    groups = defaultdict(list)
    folded = [(t or "").encode().lower() for t in texts()]
    for i, text in enumerate(folded):
        groups[text].append(i)
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark)).collect()}
    assert len(found) == len(folded)
    for i, text in enumerate(folded):
        same = groups[text]
        expected = (max(same), len(same), i == max(same), hashlib.sha256(text).hexdigest())
        assert (found[i].keep_id, found[i].group_size, found[i].kept, found[i].text_sha256) == expected


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, budget=2):
    parent = list(range(len(prints)))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= budget:
                x, y = find(i), find(j)
                parent[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_near_groups_match_all_pairs(spark):
    prints = [slow_fingerprint(t) for t in texts()]
    found = sorted(simhash.near_duplicates(documents(spark)).collect())
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == components(prints)


@pytest.mark.parametrize("leaves, at_once", [(4, 50), (1024, 1 << 21)])
def test_trie_join_keeps_every_link_of_a_dense_ball(monkeypatch, leaves, at_once):
    monkeypatch.setattr(simhash, "LEAVES", leaves)
    monkeypatch.setattr(simhash, "AT_ONCE", at_once)
    rng = np.random.default_rng(5)
    centre = int(rng.integers(2**63))
    flips = [centre ^ sum(1 << int(b) for b in rng.choice(56, k, replace=False)) for k in (0, 1, 2, 3, 4, 6) for _ in range(40)]
    prints = np.unique(np.array(flips + [centre ^ (1 << 60)], np.uint64))
    same_top = prints >> np.uint64(56) == centre >> 56
    a, b = simhash.trie_links(prints[same_top], prints[same_top], 8, 2)
    label = simhash._forest(np.searchsorted(prints, a), np.searchsorted(prints, b), len(prints))
    expected = components([int(x) for x in prints[same_top]])
    assert len(set(label[same_top].tolist())) == len(set(expected))


def test_chains_over_crowded_prefixes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # every prefix is dealt out in slices
    rng = np.random.default_rng(11)
    prints = {0, 2**63, 3}
    for start in rng.integers(0, 2**63, 6):
        at = int(start)
        for _ in range(40):
            prints.add(at)
            at ^= (1 << int(rng.integers(64))) | (1 << int(rng.integers(64)))
    prints = sorted(prints)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    edges = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), 2).collect()
    spots = {s[0]: i for i, s in enumerate(signed)}
    ends = np.array([(spots[a], spots[b]) for a, b in edges]).T
    assert len(np.unique(simhash._forest(*ends, len(prints)))) == len(set(components(prints)))


def test_odd_tables(spark):
    tables = odd_tables(spark)
    for operator in (exact_dedup.exact_duplicates, simhash.near_duplicates):
        assert {name: operator(docs).count() for name, docs in tables.items()} == {"empty": 0, "repeated": 6, "clashing": 3}
    for stage in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert stage(tables["empty"]).count() == 0
        left = stage(tables["clashing"])
        assert left.columns == tables["clashing"].columns and left.count() == 2
        assert {(r.doc_id, r.text) for r in stage(tables["repeated"]).collect()} == {(1, "same text here"), (None, None)}
        assert stage(tables["repeated"]).count() == 2


def test_a_unique_text_stays_when_its_id_repeats(spark):
    one, other = texts()[:2]
    docs = spark.createDataFrame([(1, one), (2, one), (1, other), (2, other + " x"), (None, one)], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect())) == sorted([(2, one), (1, other), (2, other + " x")])
    docs = spark.createDataFrame([(1, one), (2, one), (2, other), (None, one)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == sorted([(1, one), (2, other)])
