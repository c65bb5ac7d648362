"""SimHash groups against comparing every fingerprint with every other."""

import random

import pytest
import xxhash

from orderloom.llm import simhash


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


def by_definition(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, marks):
    root = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 2 and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for k, r in enumerate(root):
        if ids[k] is not None:
            least[r] = min(ids[k], least.get(r, ids[k]))
    return [least.get(r) for r in root]


@pytest.mark.parametrize("crowd", [0, 3, 200])
def test_components_equal_brute_force(spark, crowd):
    rng = random.Random(11)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    rows = [None, "", " \n", "One", "one", "one two", "a\x1cb c\xa0d", "long " * 40_000]
    for _ in range(150):
        text = list(base)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(len(text))] = f"w{rng.randrange(900)}"
        rows.append(" ".join(text))
    rows += [" ".join(f"w{rng.randrange(900)}" for _ in range(30)) for _ in range(60)]
    ids = [None if k == 3 else 1000 - k for k in range(len(rows))]
    marks = [by_definition(row) for row in rows]
    want = {(ids[k], f"{marks[k]:016x}", root) for k, root in enumerate(components(ids, marks))}
    got = simhash.near_fingerprints(spark, texts(spark, [(i, row, "own") for i, row in zip(ids, rows)]), crowd).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want


@pytest.mark.parametrize("crowd", [0, 1000])
def test_every_near_pair_is_linked(spark, crowd):
    rng = random.Random(2)
    marks = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    marks |= {mark ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for mark in [*marks] for _ in range(6)}
    signed = [(mark - (1 << 64) if mark >> 63 else mark,) for mark in marks]
    links = {frozenset(row) for row in simhash.near_links(spark, spark.createDataFrame(signed, "fingerprint long"), crowd).collect()}
    near = {frozenset((a, b)) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert links <= near and (crowd == 0 or links == near)


def test_no_documents(spark):
    assert simhash.near_fingerprints(spark, texts(spark, [])).count() == 0
