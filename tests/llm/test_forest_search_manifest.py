"""Overlap groups, lexical search and the manifest against plain restatements.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import lexical_search, lsh_forest, merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, tree string, terms string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(n))


def _edited(text, seed, edits):
    words, rng = text.split(), random.Random(seed)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = _prose(1, 200)
    texts = [
        *[(i, _edited(base, i, i % 7), "en") for i in range(60)],
        *[(100 + i, _prose(100 + i, 40 + i), "en" if i % 3 else None) for i in range(40)],
        (200, None, "de"),
        (201, None, "de"),
        (202, "", "de"),
        (203, " \t\n\x0b\f\r", "de"),
        (204, "Two words", "Ünd"),
        (205, "two\twords", "en"),
        (206, "É é A-a_a\x7fa 1", "en"),
        (207, _prose(7, 30_000), "en"),
        (208, base.upper(), "en"),
        (208, base.upper(), "en"),
        (None, base, "en"),
        (None, None, None),
    ]
    return [(i, t, lang, None if i == 5 else "s", len(t or ""), "clash", "clash", "clash") for i, t, lang in texts]


@pytest.fixture(scope="module")
def documents(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "table")
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(path)
    return spark.read.parquet(path)


def _overlap_groups(rows):
    """The shingle count and component of each row."""
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True)]


def _known(row):
    return tuple((x is None, x or 0) for x in row)


def test_overlap_groups(documents, rows):
    found = lsh_forest.near_duplicate_groups(documents).collect()
    expected = _overlap_groups(rows)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=_known) == sorted(expected, key=_known)
    kept = Counter(r.component_id for r in found if r.kept)
    assert kept == {r[2]: 1 for r in expected if r[2] is not None} | {None: 1}
    assert all(r.doc_id == r.component_id for r in found if r.kept)


def test_large_clusters_are_compared_in_pieces(documents, rows, monkeypatch):
    monkeypatch.setattr(lsh_forest, "PIECE_DOCUMENTS", 12)
    found = lsh_forest.near_duplicate_groups(documents).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=_known) == sorted(_overlap_groups(rows), key=_known)


def test_signatures_agree_as_the_sets_overlap():
    base = lsh_forest.shingle_hashes(_prose(3, 2000))
    for share in (0.7, 0.85, 0.95):
        own = round(len(base) * (1 - share) / (1 + share))
        a, b = base[own:], base[: len(base) - own]
        agreeing = sum(x == y for x, y in zip(lsh_forest.signature(a), lsh_forest.signature(b), strict=True))
        assert abs(agreeing / lsh_forest.HASHES - share) < 0.15


def _ranking(rows, items, best=10):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(r[0], Counter(split.findall(_lower(r[1])))) for r in rows]
    held = [(i, c) for i, c in held if c]
    total = sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * len(held) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split.findall(_lower(text))) if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item_id, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[:2], s[2] or 0))[:best])]
    return out


def test_search(spark, documents, rows, monkeypatch):
    items = [(i, _prose(500 + i, 30, "abcd")) for i in range(30)]
    items += [(40, None), (41, ""), (42, "words É a"), (42, "words É a"), (None, "two two TWO"), (43, rows[3][1])]
    table = spark.createDataFrame([(*i, "clash") for i in items], "item_id bigint, text string, doc_id string")
    expected = sorted(_ranking(rows, items), key=_known)
    found = lexical_search.search(documents, table)
    assert found.schema.simpleString() == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    assert sorted(map(tuple, found.collect()), key=_known) == expected
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 9)
    assert sorted(map(tuple, lexical_search.search(documents, table).collect()), key=_known) == expected


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(digests):
    """The digest on top and each leaf's (before, after) siblings."""
    ways, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [(digests[i : i + 8], members[i : i + 8]) for i in range(0, len(digests), 8)]
        for run, below in runs:
            for k, leaves in enumerate(below):
                for leaf in leaves:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        digests, members = [_sha("".join(run)) for run, _ in runs], [sum(below, []) for _, below in runs]
    return digests[0], ways


def test_manifest(documents, rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda i, t, lang, source, n: _sha("".join(map(field, (i, source, lang, n, t))))
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in languages:
        own = [r[:5] for r in rows if r[2] == lang]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees.append((own, *_tree([leaf(*r) for r in own])))
    root, tops = _tree([subroot for _, subroot, _ in trees])
    expected = []
    for (own, subroot, ways), top in zip(trees, tops, strict=True):
        for (i, text, *rest), way in zip(own, ways, strict=True):
            folded = leaf(i, "changed" if i == 7 else text, *rest)
            for before, after in way + top:
                folded = _sha(before + folded + after)
            expected.append((i, leaf(i, text, *rest), subroot, root, _sha("".join(b + a for b, a in way + top)), folded, i != 7))
    received = {"text": F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))}
    assert sorted(map(tuple, merkle.manifest(documents, received).collect()), key=repr) == sorted(expected, key=repr)
    # The same digests when a tree takes many blocks.
    assert sorted(map(tuple, merkle.manifest(documents, received, block_levels=1).collect()), key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert lsh_forest.near_duplicate_groups(none).isEmpty()
    assert merkle.manifest(none).isEmpty()
    assert lexical_search.search(none, items).isEmpty()
    assert lexical_search.search(documents, items.limit(0)).isEmpty()
