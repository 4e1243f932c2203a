"""Fingerprints and groups against a plain computation over all pairs."""

import re

import xxhash
from pyspark.sql import functions as F

from gtrack.llm.simhash import keep_one_of_each_group, near_duplicate_groups, near_fingerprints


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(prints, distance=2):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_all_pairs(documents, prose):
    base = prose(1, 400)
    texts = {i: prose(i, 60) for i in range(10)}
    texts |= {20 + i: base.replace(".", "!", i) for i in range(12)}
    texts |= {40: None, 41: "", 42: " \t\n", 43: "One", 44: "one", 45: "two words", 46: "ÀB C \x1c d", 47: base}
    rows = documents(list(texts.items()))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(rows.union(rows.where("doc_id = 3"))).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = groups_of(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    assert got[40][1] == got[41][1] == got[42][1] == 40 and got[47][1] == 20
    assert sorted(r.doc_id for r in keep_one_of_each_group(rows).collect()) == sorted(set(groups.values()))


def test_every_close_pair_is_joined(spark):
    prints = [0, 1, 3, 7, 15, 1 << 63, (1 << 63) | 6, 0xFF00, 0xFF03, 0xFF3F]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for distance in (0, 2, 4):
        links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
        assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > distance).count() == 0
        group = {p: p for p in signed}
        for _ in prints:
            for a, b in links.collect():
                group[a] = group[b] = min(group[a], group[b])
        plain = groups_of(dict(zip(signed, prints)), distance)
        assert len({*group.values()}) == len({*plain.values()})


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0
    assert keep_one_of_each_group(documents([])).columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_keeps_one_row_of_each_group(spark, documents, prose):
    texts = [prose(i, 60) for i in range(4)]
    rows = [(5, texts[0]), (3, texts[0]), (3, texts[1]), (3, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0]), (7, texts[3]), (7, None), (8, "")]
    kept = keep_one_of_each_group(documents(rows)).select("doc_id", "text").collect()
    assert sorted([(r.doc_id, r.text) for r in kept], key=repr) == sorted([(3, texts[0]), (3, texts[1]), (None, texts[2]), (7, texts[3]), (7, None)], key=repr)
