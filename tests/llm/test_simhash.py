"""SimHash fingerprints and their groups against brute force."""

import itertools
import random
import re

from xxhash import xxh64_intdigest

from areatiers.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(bits, distance=2):
    """The least reachable id of each, for {id: bits}."""
    parent = {i: i for i in bits}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(bits, 2):
        if (bits[a] ^ bits[b]).bit_count() <= distance:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: root(i) for i in bits}


def test_odd_rows(spark, odd_docs, odd_rows, no_docs):
    got = simhash.similar_fingerprints(odd_docs).collect()
    assert sorted((r["doc_id"] or -1, r["fingerprint"]) for r in got) == sorted((i or -1, f"{plain_fingerprint(t):016x}") for i, t in odd_rows)
    same = {r["component_id"] for r in got if r["fingerprint"] == "0" * 16}
    assert same == {6}
    assert simhash.similar_fingerprints(no_docs).count() == 0


def test_texts_longer_than_a_piece(monkeypatch):
    text = " ".join(f"Word{i}\n" for i in range(300)) + "x" * 500 + " the end"
    monkeypatch.setattr(simhash, "PIECE_BYTES", 64)
    assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


def test_groups_of_edited_texts(spark):
    dice = random.Random(4)
    rows = []
    for group in range(30):
        words = dice.choices([f"w{i}" for i in range(500)], k=80)
        for _ in range(dice.randrange(1, 12)):
            words[dice.randrange(80)] = "edited"
            rows.append((len(rows), " ".join(words)))
    got = simhash.similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = plain_groups({i: plain_fingerprint(t) for i, t in rows})
    assert len(set(expected.values())) < len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_large_groups_lose_no_link(spark):
    """Over a thousand fingerprints that agree in the same blocks, and chains of pairs."""
    dice = random.Random(5)
    crowded = [sum(1 << dice.randrange(40) for _ in range(4)) for _ in range(1200)]
    chain = list(itertools.accumulate([1 << 63] * 1 + [3 << i for i in range(0, 60, 2)], int.__xor__))
    bits = dict(enumerate(sorted({simhash.signed(b) for b in crowded + chain})))
    known = spark.createDataFrame([(b,) for b in bits.values()], "bits long")
    links = simhash.close_links(known, 2).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 2 for r in links)
    of = {b: i for i, b in bits.items()}
    got = dict((of[r["node"]], of[r["component"]]) for r in simhash.components(simhash.close_links(known, 2)).collect())
    assert {i: got.get(i, i) for i in bits} == plain_groups(bits)
