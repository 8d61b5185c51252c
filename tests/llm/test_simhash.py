import random
import re

import numpy as np
import xxhash

from velostar.llm import simhash


def plain_fingerprint(text, size=4):
    """One bit at a time, straight from the definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable id by comparing all pairs."""
    ids, root = sorted(prints), {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(400)]
    texts = {i: " ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for i in range(40)}
    base = rng.choices(vocabulary, k=300)
    for i in range(40, 110):  # a large group of near copies
        copy = list(base)
        copy[rng.randrange(300)] = f"other{rng.randrange(20)}"
        texts[i] = " ".join(copy)
    return texts | {200: None, 201: "", 202: " \n\t ", 203: "One", 204: "one", 205: "A b\nc", 206: "x " * 70000}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [*texts.items(), (40, texts[40])]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    root = plain_groups(prints)
    assert sorted(tuple(r) for r in got) == sorted((i, f"{prints[i]:016x}", root[i]) for i, _ in rows)
    kept = {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()}
    assert kept == set(root.values())


def test_links_do_not_depend_on_bucket_sizes(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 6)
    flips = [int(c) ^ sum(1 << int(b) for b in rng.integers(0, 62, 5)) for c in centres for _ in range(60)]
    prints = {i: v for i, v in enumerate(dict.fromkeys(flips))}
    frame = spark.createDataFrame([(v,) for v in prints.values()], "fingerprint long")
    want = plain_groups(prints)
    for slice_rows in (20, 50_000):
        found = simhash.fingerprint_links(frame, 4, slice_rows).collect()
        root = {v: v for v in prints.values()}

        def top(v, root=root):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in found:
            assert (a ^ b).bit_count() <= 4
            root[top(a)] = top(b)
        groups = {}
        for i, v in prints.items():
            groups.setdefault(top(v), set()).add(want[i])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []
    assert simhash.keep_one_of_each_group(docs).collect() == []
