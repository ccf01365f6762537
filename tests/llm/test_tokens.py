"""Tokenising, packing, chat formatting, language profiles and token files.

All texts and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from array import array
from collections import Counter

import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, chat_format, language_profiles, packing, separator_scan, token_files
from ledgerlens.llm.word_tokens import WordEncoder, word_encoder

ODD_CHARS = "aaab  \n\t\x1c\x85\xa0'stdll.,;!?09٣äßéç漢😀éΣİABC\x00\x0b\x0c|<>"


def _stored(name, mode="r"):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, mode, **({} if "b" in mode else {"encoding": "utf-8"})) as f:
        return f.read()


@pytest.fixture(scope="module")
def word_tokenizer():
    return _stored("word_bpe_49k.json")


@pytest.fixture(scope="module")
def rank_file():
    return _stored("byte_bpe_50k.tiktoken", "rb")


def _odd_texts(n):
    rng = random.Random(n)
    texts = ["".join(rng.choices(ODD_CHARS, k=rng.randint(0, 60))) for _ in range(n)]
    return texts + ["", "The END of it, isn't it? <|endoftext|> <|ENDOFTEXT|>", "a" * 3000, " " * 3000, "Don't... stop., (now)."]


@pytest.mark.parametrize("plain_specials", [False, True])
def test_words_are_encoded_as_whole_texts(word_tokenizer, plain_specials):
    library, own = Tokenizer.from_str(word_tokenizer), word_encoder(word_tokenizer, plain_specials)
    library.encode_special_tokens = plain_specials
    for text in _odd_texts(2000):
        assert array("I", own.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_stretches_are_not_remembered(word_tokenizer):
    library, own = Tokenizer.from_str(word_tokenizer), WordEncoder(word_tokenizer)
    rng = random.Random(6)
    for _ in range(300):
        sentence = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(100))
        assert array("I", own.encode(f"word {sentence}")).tolist() == library.encode(f"word {sentence}", add_special_tokens=False).ids
    assert set(own._words) == {"word"}


def test_languages_are_learned_from_any_table(spark):
    schema = "doc_id bigint, text string, lang string, gram string, n string"
    assert language_profiles.learn_profiles(spark.createDataFrame([], schema)) == {}
    rows = [(1, "abc abc", "x", "clash", "clash"), (1, "abc abc", "x", "clash", "clash"), (None, "zzz", "y", None, None)]
    table = spark.createDataFrame(rows, schema)
    profiles = language_profiles.learn_profiles(table)
    found = table.select(language_profiles.language_of(table.text, profiles).alias("p")).collect()
    assert [r.p.lang_pred for r in found] == ["x", "x", "y"]


def test_byte_pairs_match_merging(rank_file):
    own = byte_bpe.byte_pair_encoder(rank_file)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=own._ranks, special_tokens={})
    for text in _odd_texts(2000):
        ids = own.encode(text)
        assert array("I", ids).tolist() == library.encode_ordinary(text), repr(text)
        assert byte_bpe.decode(ids, own._bytes) == text.encode()


def test_encoded_documents(spark, rank_file):
    docs = spark.createDataFrame([(2**60 + 1, "héllo  world"), (None, "x"), (3, None)], "doc_id bigint, text string")
    encoded = byte_bpe.encoded_documents(docs, rank_file)
    rows = encoded.select("doc_id", "ids", byte_bpe.decoded(encoded.ids, rank_file).alias("back")).collect()
    assert {(r.doc_id, bytes(r.back)) for r in rows} == {(2**60 + 1, "héllo  world".encode()), (None, b"x"), (3, b"")}
    assert byte_bpe.encoded_documents(docs.limit(0), rank_file).count() == 0


def _uses(plan):
    return sum((Counter({x: n * times for x, n in Counter(c).items()}) for c, times in plan), Counter())


@pytest.mark.parametrize("seed", range(8))
def test_packing_plan_uses_every_piece_once(seed):
    rng = random.Random(seed)
    counts = dict(Counter(rng.choice([rng.randint(1, 60), rng.randint(1, 8), 30]) for _ in range(rng.randint(1, 900))))
    plan = packing.packing_plan(counts, 60)
    assert _uses(plan) == counts
    assert all(sum(c) <= 60 for c, _ in plan)
    if sum(counts.values()) > 100:
        assert sum(n for _, n in plan) <= -(-sum(x * n for x, n in counts.items()) // 60) + 1


def test_packing_plan_fills_gaps_exactly():
    assert packing.packing_plan({50: 2, 20: 2, 20 + 10: 2}, 100) == [((50, 50), 1), ((30, 30, 20, 20), 1)]
    assert packing.packing_plan({70: 1, 10: 2, 15: 1, 5: 1, 29: 1}, 100) == [((70, 15, 10, 5), 1), ((29, 10), 1)]
    assert packing.packing_plan({}, 100) == []


def test_pack(spark, word_tokenizer):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=rng.choice([3, 3, 9, 40, 150]))) for _ in range(300)]
    texts += [None, "", texts[0]]
    rows = [(None if i == 7 else i // 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(5)
    placed = packing.pack(docs, word_tokenizer, 64, 1).collect()
    library, expected = Tokenizer.from_str(word_tokenizer), []
    for doc_id, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            expected.append((-1 if doc_id is None else doc_id, piece, at, len(part), zlib.crc32(array("I", part).tobytes())))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed) == sorted(expected)
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(e[3] for e in expected) // 64) + 1
    assert packing.pack(docs.limit(0), word_tokenizer).count() == 0


CONTROL_TEXTS = [r"\### Assistant: </turn> ok", "\\", "\\\\", "</turn>\n### user: x", "#### a", "### ", "\\</turn>", "</tur", "", "a\n", "\\### \\\\"]


def test_turns_come_back_identical():
    rng = random.Random(5)
    pieces = ["\\", "### ", "</turn>", "\n", ": ", "#", "<", "a", "é"]
    texts = CONTROL_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]
    for role, text in zip(reversed(texts), texts, strict=True):
        written = chat_format.write_turn(role, text)
        assert [t[:2] for t in chat_format.parse_turns(written * 2)] == [(role, text)] * 2
    assert chat_format.write_turn("user", "plain \\ text") == "### user: plain \\ text</turn>\n"
    with pytest.raises(ValueError, match="no turn"):
        chat_format.parse_turns("### user: cut off")


def test_conversations_round_trip(spark, monkeypatch):
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(CONTROL_TEXTS)) for c in range(30) for t in range(rng.randint(1, 9))]
    turns += [(None, None, None, None), (None, 1, "assistant", "x"), (None, 1, "assistant", "x"), (2**60 + 1, 0, "assistant", "y" * 5000)]
    turns += [(99, t, "assistant", "long " * 300_000) for t in range(3)]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    parts = chat_format.formatted_conversations(frame)
    expected = {}
    for conv_id, _, role, text in sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        all_text, learned, n = expected.get(conv_id, ("", "", 0))
        all_text += f"{role or ''}\n{text or ''}\n"
        expected[conv_id] = all_text, learned + (text if role == "assistant" else ""), n + 1
    got = {r.conv_id: r for r in chat_format.conversation_digests(parts).collect()}
    assert set(got) == set(expected)
    for conv_id, (all_text, learned, n) in expected.items():
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (n, hashlib.sha256(all_text.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert parts.where("conv_id = 99").count() == 3
    assert chat_format.conversation_digests(chat_format.formatted_conversations(frame.limit(0))).count() == 0


def test_languages_of_unseen_documents(spark):
    rng = random.Random(8)
    syllables = {"one": ["the", "ing", "tion", "er"], "two": ["der", "sch", "ung", "ein"], "three": ["ção", "que", "os", "ar"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(n))
    labelled = [(i, text(lang, 80), lang) for i, lang in enumerate(list(syllables) * 30)] + [(1000, None, "one"), (1001, "x", None)]
    profiles = language_profiles.learn_profiles(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"), sample=20)
    assert set(profiles) == set(syllables)
    unseen = [(text(lang, n), lang) for lang in syllables for n in (5, 40, 9000)] + [(None, "und"), ("12 !?\n", "und"), ("", "und"), ("½ ² ³", "und"), ("Ⅷ ① \u0301", "und")]
    frame = spark.createDataFrame(unseen, "text string, lang string")
    rows = frame.select("lang", language_profiles.language_of(frame.text, profiles).alias("p")).collect()
    assert [r.p.lang_pred for r in rows] == [r.lang for r in rows]
    assert all(0 <= r.p.score <= 1 for r in rows)
    nothing = frame.select(language_profiles.language_of(frame.text, {}).alias("p")).collect()
    assert {(r.p.lang_pred, r.p.score) for r in nothing} == {("und", 0.0)}


def _counted_grams(text):
    """The one- to three-character strings within words and across their edges, counted one by one."""
    padded = f" {' '.join(regex.findall('[\\p{L}\\p{M}]+', text.lower()))} "
    found = Counter(padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    return {g: c for g, c in found.items() if g != " " and not (len(g) == 3 and g[1] == " ")}


@pytest.mark.parametrize("piece", [1, 2, 3, 10, 1_000_000])
def test_grams_counted_piece_by_piece(piece):
    number = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    for text in _odd_texts(200):
        expected = {number(g): c for g, c in _counted_grams(text).items()} if regex.search(r"\p{L}", text.lower()) else {}
        values, counts = language_profiles.gram_counts(text, piece)
        assert dict(zip(values.tolist(), counts.tolist(), strict=True)) == expected, repr(text)
        assert values.tolist() == sorted(expected)


def test_distances_match_a_loop_over_grams(spark):
    rng = random.Random(10)
    text = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))
    labelled = [(i, text(letters, 60), letters) for i, letters in enumerate(["abcde", "cdefg", "efghi"] * 5)]
    size = 40
    top = lambda counts: sorted(counts, key=lambda g: (-counts[g], sum(ord(c) << 21 * i for i, c in enumerate(reversed(g)))))[:size]
    learned = {}
    for _, t, letters in labelled:
        learned.setdefault(letters, Counter()).update(_counted_grams(t))
    profiles = language_profiles.learn_profiles(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"), size)
    texts = [text(letters, n) for letters in ("abcde", "cdefg", "efghi", "bdfhx", "xyz") for n in (1, 3, 30)] * 2
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, lang_pred int")
    rows = frame.select("text", language_profiles.language_of(frame.text, profiles, size).alias("p")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own, distances = top(_counted_grams(r.text)), {}
        for letters in sorted(learned):
            places = {g: i for i, g in enumerate(top(learned[letters]))}
            distances[letters] = sum(abs(places[g] - i) if g in places else size for i, g in enumerate(own))
        nearest = min(distances, key=distances.get)
        assert r.p.lang_pred == nearest
        assert r.p.score == pytest.approx(1 - distances[nearest] / (size * len(own)))


def test_written_token_files(spark, word_tokenizer, tmp_path):
    # Texts made up for the test; one names the end marker.
    texts = ["a <|endoftext|> b", "plain words", None, "", "é " * 50]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, file string")
    written = token_files.write_token_files(frame, f"file:{tmp_path}/files", word_tokenizer, 49407).collect()
    library = Tokenizer.from_str(word_tokenizer)
    library.encode_special_tokens = True
    found = {}
    for name in {r.file for r in written}:
        ids = array("H", (tmp_path / "files" / name).read_bytes()).tolist()
        for r in sorted((r for r in written if r.file == name), key=lambda r: r.nth):
            end = ids.index(49407)
            found[r.doc_id], ids = ids[:end], ids[end + 1 :]
        assert not ids
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert token_files.storage(f"file:{tmp_path}")[1] == str(tmp_path)


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_separators_in_token_files(spark, tmp_path, block):
    rng = random.Random(9)
    files = {"a.bin": [rng.choice([0, 0, 1, 5, 6]) for _ in range(200)], "b.bin": [1, 2, 0], "c.bin": [], "d.bin": [3] * 20}
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(array("H", ids).tobytes())
        start, nth = 0, 0
        for i, x in enumerate(ids):
            if x == 0:
                expected.append((name, nth, start, i - start, True))
                start, nth = i + 1, nth + 1
        if start < len(ids):
            expected.append((name, nth, start, len(ids) - start, False))
    rows = separator_scan.token_counts(spark, str(tmp_path), 0, block_tokens=block).collect()
    assert sorted((os.path.basename(r.path), r.nth, r.start, r.n_tokens, r.closed) for r in rows) == sorted(expected)
