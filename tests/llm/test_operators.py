"""The corpus operators against brute-force versions and round trips, on rows made up for the tests."""

import hashlib
import random
import sys
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from staffbook.llm import (
    automata, components, decontaminate, packing, quality, repeats, revisions, secrets, simhash, suffixes, token_files,
    tokens, toxicity, web_archive,
)
from staffbook.llm.tokens import Encoder


def rows(df):
    return {r[0]: r for r in df.collect()}


def test_suffix_array_sorts_all_suffixes():
    draw = random.Random(1)
    for _ in range(2000):
        text = [draw.randint(0, draw.choice((1, 4))) for _ in range(draw.randint(0, 25))]
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def check_repeats(documents):
    found, seen = rows(repeats.remove_repeats(documents, 50)), set()
    for r in sorted(documents.collect()):
        raw = (r.text or "").encode()
        strings = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = {k for i, s in enumerate(strings) if s in seen for k in range(i, i + 50)}
        seen.update(strings)
        assert bytes(found[r.doc_id].kept) == bytes(b for i, b in enumerate(raw) if i not in gone)
        assert sum(x.end - x.start for x in found[r.doc_id].removed) == len(gone)


def test_repeated_strings_are_cut_to_the_byte(odd_documents):
    check_repeats(odd_documents)
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0


def test_passages_shared_by_many_documents_are_cut(spark):
    draw = random.Random(5)
    passages = ["".join(draw.choices("ab é", k=draw.randint(20, 160))) for _ in range(12)] + ["same line again " * 9] * 4
    texts = [
        "".join(draw.choice(passages)[draw.choice((0, 0, 3)):] + draw.choice(("", "x", str(draw.random()))) for _ in range(draw.randint(0, 5)))
        for _ in range(400)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5))


def test_fingerprints_within_the_radius_share_a_component(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(150)]
    for _ in range(150):
        value = draw.choice(values)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    df = spark.createDataFrame(
        [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "doc_id bigint, fingerprint bigint")
    found = {r.node: r.root for r in components.components(simhash.link(df, 4)).collect()}
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [found.get(i, i) for i in range(len(values))] == group


def test_near_duplicates_of_odd_texts(odd_documents):
    found = rows(simhash.near_duplicates(odd_documents, 4, 4))
    assert [found[i].component_id for i in (1, 2, 3, 4, 7)] == [1, 2, 2, 2, 1]
    assert found[2].fingerprint == "0" * 16
    assert int(found[8].fingerprint, 16) == xxhash.xxh64_intdigest(b"word word word word", 42)


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.root for r in components.components(links).collect()} == {0}
    assert components.components(links.limit(0)).count() == 0


def test_leaks_are_found_and_cut(spark, odd_documents):
    items = spark.createDataFrame(
        [(10, "Quick brown fox jumps over the lazy dog near the river"), (9, "unseen words"), (8, None), (None, "first")],
        "item_id bigint, text string")
    found = rows(decontaminate.find_leaks(odd_documents, items, keep=["doc_id"]))
    assert {i for i, r in found.items() if r.hits} == {1, 5, 6, 7} and found[5]["items"] == ["10"]
    assert [tuple(h) for h in found[1].hits] == [(3, 14)]
    clean = rows(decontaminate.remove_leaks(odd_documents, items))
    assert clean[1].text == "First things. the  bank today and more." and clean[1].score == "x"
    assert decontaminate.find_leaks(odd_documents, items.limit(0)).filter("size(hits) > 0").count() == 0


# Credentials made up for the tests.
TOKENS = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(300)]


def test_automaton_knows_its_format():
    model = automata.Automaton([f"gx_{t[:20]}" for t in TOKENS])
    known, other = model.likelihood("gx_" + TOKENS[0][20:]), model.likelihood("GX-" + TOKENS[0][20:])
    assert known > -5 and other == float("-inf") and len(model.ends) < 60


def test_secrets_are_found_by_pattern_and_format(spark):
    texts = [f'password = "Zx{t[:18].upper()}q"' for t in TOKENS]
    texts += [None, "", f"see Zx{TOKENS[0][20:38].upper()}q here", "plain words only", "AKIA" + "Q7" * 8, "token=short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    formats = secrets.learn_formats(df)
    found = {i: [tuple(s) for s in r.secrets] for i, r in rows(secrets.find_secrets(df, formats, keep=["doc_id"])).items()}
    assert found[0] == [("assign", 0, 33)] and found[302] == [("format", 4, 25)] and found[304] == [("access", 0, 20)]
    assert not any(found[i] for i in (300, 301, 303, 305))
    assert rows(secrets.redact(df, formats))[302].text == "see [removed] here"


def test_every_candidate_is_scored(spark):
    # Keys made up for the test.
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def key(n, signs=letters + "0123456789"):
        return "".join(draw.choices(signs, k=n))

    plain = "the international understanding of all these characteristics and their representative sense in this region"
    texts = [f"token: {key(draw.randint(12, 40))} {plain}" for _ in range(300)]
    alone = [key(11) + "7" for _ in range(50)] + [key(20, letters) for _ in range(50)]
    alone += [f"{key(9)}X{TOKENS[i][:20]}X{key(9)}" for i in range(50)]
    texts += [f"see {k} here" for k in alone] + [plain, "call 004930123456 ------------------"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows(secrets.redact(df, secrets.learn_formats(df)))
    for start in (300, 350, 400):
        assert sum(found[i].text == "see [removed] here" for i in range(start, start + 50)) >= 47
    assert [found[i].text for i in (450, 451)] == texts[450:]


def test_dotted_and_numeric_credentials_are_found_whole(spark):
    # Keys made up for the test.
    draw = random.Random(8)

    def key(*sizes):
        return ".".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n)) for n in sizes)

    plain = "under the standing order of 2023 the annual report on page 1024 and 4711 other copies in this region then end"
    texts = [f"token: {key(8, 30, 8)} {plain}" for _ in range(300)] + [f"see {key(8, 30, 8)}. Then" for _ in range(100)]
    ordinary = ["see annual.report.pages", "see www.international-characteristics.org", "end.Understanding.Then", "call 004930123456"]
    df = spark.createDataFrame(list(enumerate(texts + ordinary)), "doc_id int, text string")
    found = rows(secrets.redact(df, secrets.learn_formats(df)))
    assert sum(found[i].text == "see [removed]. Then" for i in range(300, 400)) >= 95
    assert [found[400 + i].text for i in range(4)] == ordinary
    numbers = [f"token={draw.randrange(10**15, 10**16)} {plain}" for _ in range(300)] + ["see 4929123456781234 here"]
    df = spark.createDataFrame(list(enumerate(numbers)), "doc_id int, text string")
    assert rows(secrets.redact(df, secrets.learn_formats(df)))[300].text == "see [removed] here"


def test_formats_are_learned_from_few_examples(spark):
    # Keys made up for the test.
    texts = [f"token=Kx{t[:22].upper()}" for t in TOKENS[:5]] + [f"see Kx{t[:22].upper()} here" for t in TOKENS[5:25]]
    texts += ["see Kx7A here", "see understanding2024 here"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = rows(secrets.redact(df, secrets.learn_formats(df)))
    assert sum(found[i].text == "see [removed] here" for i in range(5, 25)) >= 5
    assert [found[i].text for i in (25, 26)] == texts[25:]


def test_archives_give_back_every_page(spark, tmp_path):
    html = "<p>" + "ä" * 100
    pages = spark.createDataFrame(
        [(3, "http://a/ b", html), (1, None, html), (2, "http://c", None), (5, "x", "short"), (6, "x", "short")],
        "page_id bigint, url string, html string")
    packages = web_archive.write_archives(pages, str(tmp_path / "w"))
    found = rows(web_archive.read_archives(packages))
    assert (found[3].record_type, found[3].refers_to, found[3].payload_bytes) == ("revisit", 1, 203)
    assert [found[i].record_type for i in (1, 2, 5, 6)] == ["response"] * 4
    assert found[2].payload_digest == hashlib.sha256(b"").hexdigest()
    assert zipfile.ZipFile(packages.first().path).testzip() is None


def test_only_pairs_that_failed_are_compared_again(spark, monkeypatch):
    tried, decode = [], revisions._decode
    monkeypatch.setattr(revisions, "_decode", lambda pairs, growth: tried.append(pairs) or decode(pairs, growth))
    monkeypatch.setattr(revisions, "ROUNDS", 3)
    pairs = spark.createDataFrame([(i, list(range(i * 7)), list(range(i * 3, i * 9))) for i in range(1, 60)], "id bigint, a array<bigint>, b array<bigint>")
    hashed = pairs.select("id", F.lit(0).alias("pair"), *[F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in "ab"])
    assert {r.id: r.differing for r in revisions.differing(hashed).collect()} == {i: 5 * i for i in range(1, 60)}
    assert 0 < tried[1].count() < 59
    assert all("Join" not in p._jdf.queryExecution().optimizedPlan().toString() for p in tried)


def test_revisions_match_set_differences(spark, odd_documents):
    pairs = spark.createDataFrame(
        [(i, 0, list(range(i * 7)), list(range(i * 3, i * 9))) for i in range(1, 60)], "id bigint, pair int, a array<bigint>, b array<bigint>")
    hashed = pairs.select("id", "pair", *[F.transform(c, lambda x: F.xxhash64(x)).alias(c) for c in "ab"])
    assert {r.id: r.differing for r in revisions.differing(hashed).collect()} == {i: 5 * i for i in range(1, 60)}
    found = rows(revisions.compare_revisions(odd_documents))
    assert len(found) == 9 and found[1].fingerprint == found[7].fingerprint and found[4].near_next == 0 and found[2].near_next == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(tokenizer_dir, name):
    encoder, draw = Encoder(f"{tokenizer_dir}/{name}"), random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "'s", "é", "́", "Σ", "12", "<|endoftext|>", "!?", "\xa0", "漢字", "\x1c"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    ids, ends = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, ends[:-1], ends[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_frees_its_words(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_BYTES", 100_000)
    with tokens.encoder(f"{tokenizer_dir}/byte_bpe_50k.json") as encode:
        for start in range(0, 50_000, 500):
            encode.encode(pa.array([" ".join(f"word{n}" for n in range(start, start + 500))]))
            assert sum(sys.getsizeof(w) + sys.getsizeof(i) for w, i in (encode.words | encode.older).items()) < 150_000
    assert not encode.words and not encode.older


def test_token_files_hold_every_document(odd_documents, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    found = rows(token_files.read_token_files(token_files.write_token_files(odd_documents, path, str(tmp_path / "t"), 2)))
    tokenizer, start = Encoder(path).tokenizer, 0
    for r in sorted(odd_documents.collect()):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_packing_places_every_piece_once(odd_documents, tokenizer_dir):
    pieces = packing.token_pieces(odd_documents, f"{tokenizer_dir}/word_bpe_49k.json", 1, 64)
    sequences = {}
    for r in packing.pack(pieces, 64).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places)]).tolist()[:-1] and sum(p[1] for p in places) <= 64
    assert sum(map(len, sequences.values())) == pieces.count()


def test_packing_fills_gaps_exactly():
    assert packing.pack_lengths({70: 3, 30: 1, 10: 4, 20: 2, 5: 1}, 100)[:2] == [((70, 30), 1), ((70, 20, 10), 2)]


def test_classifiers_separate_made_up_classes():
    draw = random.Random(4)
    plain = [" ".join(draw.choices("river stone light walks under green".split(), k=40)) for _ in range(600)]
    noisy = [t.replace(" ", " | ") for t in plain[:300]]
    model = quality.fit_quality([x for pair in zip(plain, noisy) for x in ((pair[0], 1), (pair[1], 0)) for _ in (0,)][::-1])
    assert 0 <= model.scorer()([""])[0] <= 1
    rude = [t.replace("stone", "awful", 1) if i % 3 == 0 else t for i, t in enumerate(plain)]
    sample = [(t, int("awful" in t)) for t in rude]
    score = toxicity.fit_toxicity(sample[:400]).scorer()([t for t, _ in sample[400:]])
    truth = np.array([y for _, y in sample[400:]], bool)
    assert score[truth].min() > score[~truth].max()
    assert quality.fit_quality([]).scorer()(["x"])[0] == toxicity.fit_toxicity([]).scorer()(["x"])[0] == 0.5


def test_quality_dictionaries_know_the_ends_of_long_texts():
    draw = random.Random(8)

    def text(last):
        return " ".join(draw.choices("river stone light walks under green".split(), k=2000) + draw.choices(last, k=2000))

    sample = [(text(["meadow", "harvest"] if y else ["jackpot", "casino"]), y) for _ in range(40) for y in (1, 1, 0, 0)]
    model = quality.fit_quality(sample)
    assert b"harvest" in model.good and b"casino" in model.bad
