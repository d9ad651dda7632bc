import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shopfloor.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def slow_components(prints):
    """Smallest id within reach, for a list of (id, fingerprint)."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for (i, a), (j, b) in combinations(prints, 2):
            if (a ^ b).bit_count() <= 4 and label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def test_every_four_positions_hold_an_indexed_set():
    sets = [set(x) for x in simhash.index_positions()]
    assert len(sets) == 20
    assert all(any(x <= set(four) for x in sets) for four in combinations(range(8), 4))


def test_fingerprints_equal_the_plain_definition(odd_documents):
    got = {(r.doc_id, r.fingerprint % 2**64) for r in simhash.fingerprints(odd_documents).collect()}
    assert got == {(r.doc_id, slow_fingerprint(r.text)) for r in odd_documents.collect()}


@pytest.mark.parametrize("sizes", [[1], [255, 256, 1, 254], [5, 2000, 510, 511]])
def test_ones_are_counted_by_bit(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, sum(sizes), dtype=np.uint64) | np.uint64(1 << 63 | 1)
    heads = np.cumsum(sizes) - sizes
    expected = [[sum(int(h) >> bit & 1 for h in hashes[i:i + n]) for bit in range(64)] for i, n in zip(heads, sizes, strict=True)]
    assert simhash.ones_by_bit(hashes, heads).tolist() == expected


def test_components_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = " ".join(f"w{i}" for i in range(400)).split()
    rows = []
    for i in range(120):
        words = list(base) if i % 3 else [f"v{i}-{j}" for j in range(30)]
        for j in draw.integers(0, len(words), i % 7):
            words[j] = f"changed{i}"
        rows.append((1000 - i, " ".join(words)))
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = slow_components([(i, slow_fingerprint(t)) for i, t in rows])
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < 100


def test_links_within_a_list_connect_what_brute_force_connects():
    draw = np.random.default_rng(1)
    prints = draw.integers(0, 2**63, 6, dtype=np.uint64)[draw.integers(0, 6, 300)]
    for _ in range(5):
        prints = prints ^ (np.uint64(1) << draw.integers(0, 64, prints.size, dtype=np.uint64))
    a, b = simhash.spanning_links(prints, 4)
    assert len(a) < prints.size
    label = list(range(prints.size))
    for i, j in zip(a, b, strict=True):
        old, new = max(label[i], label[j]), min(label[i], label[j])
        label = [new if x == old else x for x in label]
    assert label == list(slow_components([(i, int(p)) for i, p in enumerate(prints)]).values())


@pytest.mark.parametrize("max_bits", [2, 4])
def test_split_lists_connect_the_same_fingerprints(monkeypatch, max_bits):
    """Fingerprints that share three bytes, as in a list of the index, some of them a few bits apart."""
    draw = np.random.default_rng(7)
    prints = draw.integers(0, 2**40, 300, dtype=np.uint64)[draw.integers(0, 300, 500)]
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << draw.integers(0, 40, prints.size, dtype=np.uint64))
    monkeypatch.setattr(simhash, "SHORT_LIST", 4)

    def groups(a, b):
        label = list(range(prints.size))
        for i, j in zip(a, b, strict=True):
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
        return label

    found = groups(*simhash.links_in_list(prints, max_bits))
    assert found == groups(*simhash.spanning_links(prints, max_bits)) and 50 < len(set(found)) < 490


def test_odd_rows_and_empty_table(odd_documents, no_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert {r.component_id for r in found if r.doc_id < 4} == {0}
    assert simhash.near_duplicates(no_documents).count() == 0
