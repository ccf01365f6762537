"""Operators over documents against plain restatements of what they compute.

All texts here are made up for the tests, credentials and deliberately broken lines included.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import credentials, digest_index, line_dedup, line_frequency, simhash
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.rows import row_number, without_rows
from ledgerlens.session import work_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, key string"
WS = r"[\x20\x09-\x0D]"
COMMON = "all rights reserved by the owner of this page"


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _prose(1, 120)
    return [
        (1, base),
        (2, base + "  "),
        (3, base.replace(" ", "\n", 7)),
        (4, base.replace(base.split()[60], "changed", 1)),
        (None, base),
        (5, None),
        (5, None),
        (6, ""),
        (7, " \t\n\x0b\f\r"),
        (8, "two words"),
        (9, "One Line here\n  one line here\t\nother\n\nONE LINE HERE"),
        (10, "one line here\nsomething else entirely"),
        (10, "one line here\nsomething else entirely"),
        (11, "x y z x y z\nx y z é ñ # $ <b>"),
        (12, "a b c d a b c e f b c d"),
        (13, _prose(2, 20_000)),
        (14, "\x0b".join(["k"] * 60)),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, None if i == 8 else "s", len(t or ""), "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "text").persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(documents, texts):
    def expected(text):
        words = _words(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    rows = line_frequency.quality_verdicts(documents).collect()
    got = sorted((r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted((i or 0, *expected(t)) for i, t in texts)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    own = [(i, f"{COMMON}\n{_prose(100 + i, 60)}", "en", "a", None, "r", "k") for i in range(20)]
    shell = [(50, "\n".join([COMMON.upper()] + [f"{COMMON} {k}" for k in range(6)]), "en", "a", 9, "r", "k")]
    notices = [(100 + i, "\n".join([f"{COMMON} {k}" for k in range(6)] + [_prose(200 + i, 60)]), "en", "a", 9, "r", "k") for i in range(20)]
    elsewhere = [(200, f"{COMMON}\n{_prose(300, 60)}", "en", "b", 9, "r", "k")]
    copies = [(300 + i, f"{_prose(400, 40)}\n{_prose(401, 40)}", "en", "a", 9, "r", "k") for i in range(40)]
    docs = spark.createDataFrame(own + shell + notices + elsewhere + copies, SCHEMA)
    kept = line_frequency.clean_documents(docs)
    assert kept.schema.names == docs.schema.names
    by_id = {r.doc_id: r for r in kept.collect()}
    assert set(by_id) == {*range(20), *range(100, 120), 200, *range(300, 340)}
    assert by_id[3].text == _prose(103, 60) and by_id[3].n_chars == len(by_id[3].text)
    assert by_id[105].text == _prose(205, 60)
    assert by_id[200].text == elsewhere[0][1]
    assert by_id[301].text == copies[0][1]


@pytest.mark.parametrize("seed", range(3))
def test_depleted_pages_are_rejected_however_little_is_their_own(spark, seed):
    template = [_prose(10_000 * (seed + 1) + k, 60) for k in range(10)]
    page = lambda i, n: (i, "\n".join([*template, _prose(1000 * (seed + 1) + i, n)]), "en", f"{n} own words", 1, "r", "k")
    pages = [page(1000 * n + i, n) for n in (5, 10, 20, 30, 60, 120, 200) for i in range(30)]
    kept = line_frequency.clean_documents(spark.createDataFrame(pages, SCHEMA))
    assert {r.doc_id: r.text for r in kept.collect()} == {r[0]: r[1].split("\n")[-1] for r in pages if r[0] >= 200_000}


def test_frequent_lines_match_a_count(spark):
    rng = random.Random(5)
    lines = [_prose(700 + k, 12) for k in range(60)]
    pick = lambda: "\n".join(rng.choice(["", " \t"]) + x for x in rng.choices(lines, range(60), k=8))
    pages = [(i, pick() if i % 9 else lines[0], "en", rng.choice([None, "a", "b"]), 1, "r", "k") for i in range(200)]
    holders = {}
    for _, text, _, host, *_ in pages:
        for line in text.split("\n"):
            holders.setdefault((host, line.strip()), set()).add(text)
    rows = line_frequency.quality_verdicts(spark.createDataFrame(pages, SCHEMA)).collect()
    expected = {i: sum(12 for x in text.split("\n") if len(holders[host, x.strip()]) <= 10) for i, text, _, host, *_ in pages}
    assert {r.doc_id: r.n_words_left for r in rows} == expected and 0 < sum(expected.values()) < sum(r.n_words for r in rows)


def test_exact_copies(documents, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(WS, "", t or ""), []).append((-len(t or ""), i is None, i or 0))
    expected = []
    for bare, members in groups.items():
        _, missing, keep = min(members)
        digest = hashlib.sha256(bare.encode()).hexdigest()
        expected += [(m[2], None if missing else keep, len(members), digest) for m in members]
    rows = digest_index.deduplicate_once(documents).collect()
    got = [(r.doc_id or 0, r.keep_id, r.group_size, r.digest.hex()) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.keep_id == r.doc_id for r in rows if r.kept)


def test_digest_index_over_several_loads(spark):
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id bigint, text string")
    index = digest_index.open_index(spark, work_path(spark, "test_index"), 4)
    kept = lambda d, load: {r.doc_id for r in digest_index.deduplicate(d, index, load, 4).collect() if r.kept}
    first, second = docs((1, "a b"), (2, "ab"), (3, "c")), docs((4, "a  b longer"), (5, "A"), (6, "c "), (7, "A"))
    assert kept(first, "one") == {1, 3}
    assert kept(first, "one") == {1, 3}, "a repeated load gives the same result"
    assert kept(second, "two") == {4, 5}
    assert spark.table(index).count() == 4
    again = digest_index.deduplicate(docs((8, "c")), index, "three", 4).first()
    assert (again.keep_id, again.kept) == (3, False)


def test_fingerprints(documents, texts):
    import xxhash

    def expected(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = _words(lower)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = sorted((r.doc_id or 0, r.fingerprint % 2**64) for r in simhash.fingerprints(documents).collect())
    assert got == sorted((i or 0, expected(t)) for i, t in texts)


@pytest.mark.parametrize(("max_bits", "segments"), [(3, 5), (3, 8), (3, 4), (2, 3), (5, 8)])
def test_every_similar_pair_is_found(spark, max_bits, segments):
    rng = random.Random(max_bits * segments)
    values = set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        values.add(centre)
        for _ in range(12):
            flipped = centre
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                flipped ^= 1 << bit
            values.add(flipped)
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    near = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % 2**64).bit_count() <= max_bits}
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    assert {(r.a, r.b) for r in simhash.similar_fingerprints(frame, max_bits, segments).collect()} == near


def test_dense_fingerprints_give_few_links(spark):
    centres = [random.Random(i).getrandbits(63) for i in range(3)]
    dense = [c ^ (1 << a) ^ (1 << b) for c in centres for a in range(40) for b in range(a)]
    bridge = [centres[0] ^ 0b111 << 50, centres[0] ^ 0b111111 << 50]  # three bits apart each
    distinct = sorted({*dense, *bridge, 77})
    frame = spark.createDataFrame([(v,) for v in distinct], "fingerprint bigint")
    root = {v: v for v in distinct}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    pairs = 0
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 3:
                pairs += 1
                root[find(a)] = find(b)
    members = lambda rows: {frozenset(v for v, c in rows if c == own) for own in {c for _, c in rows}}
    found = [(r.fingerprint, r.component) for r in simhash.fingerprint_components(frame).collect()]
    assert members(found) == members([(v, find(v)) for v in distinct])
    assert simhash.representative_links(frame).count() <= 10 * len(distinct) < pairs


def test_components(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, 101 + i) for i in range(30)]
    loose = [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    links = [*chain, *star, *loose, (500, 500)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {(r.node, r.component) for r in got.collect()} == {(x, find(x)) for x in list(root)}


def test_near_duplicates_keep_one(spark, documents):
    groups = simhash.near_duplicate_groups(documents).collect()
    by_component = {}
    for r in groups:
        by_component.setdefault(r.component_id, []).append(r)
    assert all(sum(r.kept for r in members) == 1 for members in by_component.values())
    assert {r.doc_id for r in by_component[1]} >= {1, 2, 3, None}
    assert {r.doc_id for r in by_component[5]} == {5, 6, 7}


def test_line_deduplication(documents, texts):
    rows = sorted(enumerate(texts), key=lambda x: (x[1][0] is None, x[1][0] or 0))
    holders, expected = {}, []
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    for n, (_, text) in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(line, []).append(n)
    for n, (i, text) in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or holders[key(x)][0] == n]
        expected.append((i or 0, len(lines), len(lines) - len(left), "\n".join(left)))
    got = [(r.doc_id or 0, r.n_lines, r.n_dropped, r.text) for r in line_dedup.deduplicated_lines(documents).collect()]
    assert sorted(got) == sorted(expected)


def test_common_line_is_dropped_like_any_other(spark, monkeypatch):
    texts = [(i, f"Printed on every page\nOnly on page number {i}\nShared by pages of {i // 2}") for i in range(40)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    plans = []
    for share in (1, 4):  # none is common, then the first line is
        monkeypatch.setattr(line_dedup, "COMMON_SHARE", share)
        plans.append({r.doc_id: r.text for r in line_dedup.deduplicated_lines(frame).collect()})
    assert plans[0] == plans[1]
    assert plans[0][0] == texts[0][1]
    assert plans[0][2] == "Only on page number 2\nShared by pages of 1"
    assert plans[0][3] == "Only on page number 3"


KEY = "AKIA" + "Q7" * 8
TOKEN = "aB3" * 13 + "x"
SECRET_TEXTS = [
    (1, "é😀 password: hunter2hunter then Token='abc' secret=token=abcdefgh12 api-key=zzzzzzzzz"),
    (2, f"id {KEY} and {TOKEN} " + "f0" * 20),
    (3, f"nothing near {TOKEN}"),
    (4, f"user_name = someone{' ' * 400}{TOKEN}"),
    (5, f"{'.' * 290}https://db.example.com:99/x {TOKEN} AKIASHORT PASSWORD = token : abcdefgh12"),
    (6, None),
    (6, "client_id: someone at https://example.com"),
]


def test_secret_spans(spark):
    assign = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    docs = spark.createDataFrame(SECRET_TEXTS, "doc_id bigint, text string")
    expected, weak = [], {2: 1, 5: 2}
    for i, text in SECRET_TEXTS:
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        expected.append((i, sorted(found)))
    rows = credentials.secret_spans(docs).collect()
    sure = [(r.doc_id, [(s.start, s.rank - 1, s.end) for s in r.spans or [] if s.rank <= 3]) for r in rows]
    assert sorted(sure) == sorted(expected)
    assert {r.doc_id: n for r in rows if (n := sum(s.rank > 3 for s in r.spans or []))} == weak


SHORT_KEY = "x7Rk2mQ9Lp4Tz8Wb1Nc6Vd3Hs5Jf0YgA"
SAFE_KEY = "q8Zt-3LmX_w7Rb2-Kd9Vn_4PsHc6-Yf1Gj_5TeUa0"


@pytest.mark.parametrize("token", [SHORT_KEY, SAFE_KEY])
def test_short_and_url_safe_keys_count_beside_an_identifier(spark, token):
    texts = [
        f"my_client_id = Ab3{SHORT_KEY} and {token} here",
        f"{KEY} {token}",
        f"client_id: Ab3{SHORT_KEY} alone",
        f"https://example.com/{token} client_id: someone",
        f"https://example.com {token}",
        f"only {token}",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans or []] for r in credentials.secret_spans(docs).collect()}
    assert spans[0] == [("weak_identifier", f"client_id = Ab3{SHORT_KEY}"), ("weak_token", token)]
    assert spans[1] == [("access", KEY), ("weak_token", token)]
    assert not any(spans[i] for i in range(2, 6))


def test_linked_parts_match_a_search_over_all_pairs(spark):
    rng = random.Random(7)
    parts = [
        (rng.randint(0, 2), kind, credentials.ROLES[kind], at, at + 40)
        for kind, at in ((rng.choice(credentials.KINDS), rng.randint(0, 40_000)) for _ in range(300))
    ]
    expected = {
        p
        for p in parts
        if p[1].startswith("weak")
        and any(p[0] == q[0] and (p[2] == "secret") != (q[2] == "secret") and abs(p[3] - q[3]) <= 300 for q in parts)
    }
    frame = spark.createDataFrame(parts, "row bigint, kind string, role string, start int, end int")
    assert {tuple(r) for r in credentials.linked_weak_parts(frame).select(frame.columns).collect()} == expected


def test_redaction(spark):
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in SECRET_TEXTS], "doc_id bigint, text string, n_chars bigint, spans string")
    clean = credentials.redact_documents(docs)
    assert clean.schema.names == docs.schema.names
    rows = {(r.doc_id, r.text is None): r for r in clean.collect()}
    assert rows[2, False].text == f"id {credentials.MASK} and {credentials.MASK} {credentials.MASK}"
    assert rows[2, False].n_chars == len(rows[2, False].text)
    assert rows[1, False].text.startswith(f"é😀 {credentials.MASK} then Token='abc' {credentials.MASK} api-key")
    assert rows[3, False].text == SECRET_TEXTS[2][1] and rows[3, False].n_chars == 5
    assert rows[6, True].n_chars == 5


def test_addresses_are_not_masked(spark):
    # The text and its checksum are made up for the test.
    text = f"See https://example.org/docs for details. Fixed in commit {'0123456789abcdef' * 2}01234567 today."
    docs = spark.createDataFrame([(1, text, 5, "x")], "doc_id bigint, text string, n_chars bigint, spans string")
    assert credentials.redact_documents(docs).first().text == f"See https://example.org/docs for details. Fixed in commit {credentials.MASK} today."


def test_empty_tables(none):
    assert line_frequency.quality_verdicts(none).count() == 0
    assert line_frequency.clean_documents(none).schema.names == none.schema.names
    assert digest_index.deduplicate_once(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert credentials.secret_spans(none).count() == 0
    assert credentials.redact_documents(none).count() == 0
    assert line_dedup.deduplicated_lines(none).count() == 0


def test_rows_are_dropped_whatever_the_column_names(documents):
    number = documents.select(row_number(documents).alias("row"), "doc_id").where("doc_id = 10")
    left = without_rows(documents, number)
    assert left.schema == documents.schema
    assert left.count() == documents.count() - 2


def test_rows_keep_their_number_when_files_are_split_differently(spark, tmp_path):
    spark.range(40_000).repartition(3).write.option("parquet.block.size", 4096).parquet(str(tmp_path / "t"))
    numbers, split = [], "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    for size in (before, "20k"):
        spark.conf.set(split, size)
        table = spark.read.parquet(str(tmp_path / "t"))
        numbers.append((table.rdd.getNumPartitions(), {tuple(r.row): r.id for r in table.select(row_number(table).alias("row"), "id").collect()}))
    spark.conf.set(split, before)
    assert numbers[0][0] < numbers[1][0]
    assert numbers[0][1] == numbers[1][1] and len(numbers[0][1]) == 40_000
