"""The corpus jobs against brute force, exact round trips and held-out accuracy, on small
made-up rows that include NULLs, empty and very long texts, repeated rows and ties."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from casetrail.llm import (
    decontaminate, licenses, packing, preferences, quality_discriminant, quality_rules, secrets, simhash, text_stats,
    toxicity, url_rules,
)
from casetrail.llm.components import component_roots

DOCUMENT = "doc_id long, text string, lang string, n_words string"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows; the column ``n_words`` clashes with one that the jobs add."""
    long = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))
    texts = [None, "", " \n\t ", "one", "one two", "ONE two\x0bthree", "a b c d e f g h " * 4, "é É İ K\u00a0x", long,
             "line\nline\n\nline two\nline", "same text here again", "same text here again", "x" * 5000]
    rows = [(i, t, "en", "x") for i, t in enumerate(texts)] + [(3, "one", "en", "x"), (None, "one two", None, None)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def same_rows(got, want):
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_url_rules_equal_comparison_with_every_rule(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/e")]
    urls = [None, "", "no url", "http://", "http://Example.COM/en/x?y#z", "https://www.example.com/en/", "http://a.net/english",
            "http://com", "x://notexample.com/en/", "http://a.net?/e", "http://.com/", "http://a.net/e"] + ["http://b.com/"] * 3

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = lower(re.split("[/?#]", rest, maxsplit=1)[0])
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        fits = [(len(h + p), h + p, a) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i % 9, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULES_SCHEMA))
    same_rows([tuple(r) for r in got.collect()], [(i % 9, u, *judged(u)) for i, u in enumerate(urls)])
    none = url_rules.judge_urls(pages, spark.createDataFrame([], url_rules.RULES_SCHEMA))
    assert {r.verdict for r in none.collect()} == {"allow"} and none.count() == len(urls)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 200)]
    star = [(1000, k) for k in range(1001, 1200)]
    links = spark.createDataFrame(chain + star + [(5, 5), (None, 1), (3, 2)], "u long, v long")
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {i: 0 for i in range(201)} | {k: 1000 for k in range(1000, 1200)}


def simhash_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd, nothing):
    got = simhash.near_duplicate_groups(odd).collect()
    same_rows([(r.doc_id, r.fingerprint) for r in got], [(i, f"{simhash_by_hand(t):016x}") for i, t in texts_of(odd)])
    group = {r.doc_id: r.component_id for r in got}
    assert group[0] == group[1] == group[2] == 0 and group[11] == 10 and group[None] == 4
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and Counter(r.doc_id for r in kept.collect())[3] == 1
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_every_group_keeps_one_document(spark):
    a, b, c = ("red boats sail far out at sea", "nine old men play cards all night", "my left shoe has a hole in it")
    rows = [(1, a), (2, a), (1, b), (1, b), (None, b), (None, c), (None, c), (None, c.upper())]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    same_rows([(r.doc_id, r.text.lower()) for r in kept], [(1, a), (1, b), (None, c)])


@pytest.mark.parametrize("long_run", [simhash.LONG_RUN, 16])
def test_tiles_find_every_near_fingerprint(spark, long_run):
    rng = np.random.default_rng(0)
    seeds = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    prints = {int(s) for s in seeds} | {int(s) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), False)) for s in seeds for _ in range(40)}
    prints = sorted(prints)
    links = simhash.near_links(spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long"), long_run=long_run)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= simhash.RADIUS:
                root[find(a)] = find(b)
    want = Counter(find(p) for p in prints)
    got = {r.node & (1 << 64) - 1: r.root for r in component_roots(links).collect()}
    assert Counter(Counter(got.get(p, p) for p in prints).values()) == Counter(want.values())


def test_leaks_need_question_and_answer(spark, nothing):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, text(20) + ".", text(8)) for i in range(30)]
    docs = []
    for i, (_, question, answer) in enumerate(items[:10]):
        docs += [(10 * i, f"{text(300)} {question.upper()} {answer}! {text(50)}", i), (10 * i + 1, f"{text(90)} {question} {text(30)}", None)]
    docs += [(500, None, None), (501, "", None), (502, text(5000), None)]
    table = spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string")
    bench = spark.createDataFrame([*items, (98, None, None), (99, "", "")], "item_id long, question string, answer string")
    same_rows([(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, bench).collect()], [(d, i) for d, _, i in docs if i is not None])
    kept = {r.doc_id for r in decontaminate.drop_leaks(table, bench).collect()}
    assert kept == {d for d, _, i in docs if i is None}
    assert decontaminate.find_leaks(nothing, bench).count() == 0 and decontaminate.drop_leaks(table, bench.limit(0)).count() == len(docs)


def stats_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if twice[r] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics(spark, odd):
    got = text_stats.with_text_stats(odd).select("doc_id", "_stats.*").collect()
    same_rows([tuple(r)[:6] for r in got], [(i, *stats_by_hand(t)) for i, t in texts_of(odd)])


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up documents: prose, and junk full of signs or of few words."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.randint(40, 200))
        good = i % 3 > 0
        if not good:
            words = [w + "$$" for w in words] if i % 2 else [w.upper() + "!!" for w in rng.choices(words[:12], k=len(words))]
        toxic = i % 7 == 0
        if toxic:
            words[5:5] = rng.sample(["grumbleface", "sillyhead", "noodlebrain", "gloopnose"], 2)
        rows.append((i, " ".join(words), int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_learned_rules_reject_junk_and_keep_prose(spark, marked, odd, nothing):
    rules = quality_rules.fit_quality_rules(marked, marked.select("doc_id", "quality"))
    kept = {r.doc_id for r in quality_rules.keep_quality(marked, rules).collect()}
    good = {r.doc_id for r in marked.where("quality = 1").collect()}
    assert len(kept - good) <= 6 and len(good - kept) <= 6
    assert quality_rules.fit_quality_rules(nothing, marked.select("doc_id", "quality")) == []
    judged = quality_rules.judge_quality(odd, rules)
    assert judged.count() == odd.count() and judged.where("_failed").count() >= 8


def test_rules_are_sought_past_one_that_is_not_precise(spark):
    # Made-up measures: most bad rows shout, as do a few good ones; the other bad rows are full of signs.
    rows = [(0, 0.9, 0.0)] * 200 + [(1, 0.9, 0.0)] * 20 + [(0, 0.0, 2.0)] * 60 + [(1, 0.0, 0.0)] * 600
    table = spark.createDataFrame([(*r, i % 3 == 0) for i, r in enumerate(rows)], "_label int, upper_share double, symbols_per_word double, _prune boolean")
    rules = quality_rules.learn_rules(table.withColumns({m: F.lit(0.5) for m in quality_rules.MEASURES if m not in table.columns}))
    assert [[c[:2] for c in r] for r in rules] == [[("symbols_per_word", True)]]


def test_repetitive_documents_need_no_rule(spark):
    # Made-up documents: the bad ones only repeat themselves.
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, f"{t} {t}" if i % 3 == 0 else t, int(i % 3 > 0)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    rules = quality_rules.fit_quality_rules(docs, docs.select("doc_id", "quality"))
    assert rules == [] and quality_rules.keep_quality(docs, rules).where("quality = 0").isEmpty()


def test_discriminant_on_held_out_documents(spark, marked, odd):
    scored = quality_discriminant.score_quality(marked, marked.select("doc_id", "quality")).where(quality_discriminant.fold() == 0)
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    for labels in (marked.select("doc_id", "quality"), marked.select("doc_id", "quality").limit(0)):
        scores = [r.score for r in quality_discriminant.score_quality(odd, labels).collect()]
        assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)


def test_licence_phrases_and_notices(spark, odd):
    texts = ["MIT License, mit license. und mit licenses éMIT License", "cc by-nc 4.0", "GNU General\nPublic   License", None, "",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and",
             "license mit apache " * 2000 + "apache license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    phrases = [t.phrase.split() for t in licenses.PHRASES]

    def places(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), sorted((i, k) for k, p in enumerate(phrases) for i in range(len(words)) if words[i:i + len(p)] == p)

    got = licenses.scan_licenses(docs, licenses.PHRASES + licenses.NOTICES).collect()
    same_rows([(r.doc_id, (r.n_words, [(h.start, h.template) for h in r.notices if h.template < len(phrases)])) for r in got],
              [(i, places(t)) for i, t in texts_of(docs)])
    assert any(h.template >= len(phrases) and h.label == "mit" for r in got for h in r.notices)


def test_packing_is_gapless_and_close_to_the_least_number(spark, odd, nothing):
    for seed in range(200):
        rng = random.Random(seed)
        length = rng.choice([10, 20, 64])
        counts = {rng.randint(1, length): rng.randint(1, 6) for _ in range(rng.randint(1, 12))}
        ranks, sequences = Counter(), {}
        for p in sorted(packing.plan_packing(counts, length)):
            assert p.rank == ranks[p.size]
            ranks[p.size] += p.count
            for i in range(p.count):
                sequences.setdefault(p.sequence + i // p.each, []).append((p.offset + i % p.each * p.size, p.size))
        assert ranks == Counter(counts)
        for own in sequences.values():
            ends = np.cumsum([0, *(size for _, size in sorted(own))])
            assert [at for at, _ in sorted(own)] == list(ends[:-1]) and ends[-1] <= length
        # No packing has fewer sequences than the tokens fill, or than items over half of one.
        least = max(-(-sum(k * n for k, n in counts.items()) // length), sum(n for k, n in counts.items() if 2 * k > length))
        assert len(sequences) <= 1.25 * least + 1
    tokenizer = packing.default_tokenizer()
    packed = packing.pack_documents(odd, tokenizer).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS
    ids = [len(packing.load_tokenizer(tokenizer).encode(t or "")) + 1 for _, t in texts_of(odd)]
    assert packed.length.sum() == sum(ids) and packing.pack_documents(nothing, tokenizer).count() == 0


def test_tokens_equal_the_tokenizers_library(odd):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    other, own = Tokenizer.from_file(path), packing.load_tokenizer(path)
    for text in [t or "" for _, t in texts_of(odd)] + ["<|endoftext|>", " a<|endoftext|> b", "x\u0085y  z\n\n ", "it's we'll", "\x1c x", "日本 ½²"]:
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_disguised_words_are_restored_and_scored(spark, marked, odd):
    labels = marked.select("doc_id", "toxic")
    scored = toxicity.score_toxicity(marked, labels).join(labels, "doc_id").where(quality_discriminant.fold() == 0).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scored]) > 0.97
    # Made-up disguises of the made-up insults.
    hidden = ["you gr0mbleface s1llyh3ad", "s i l l y h e a d and n00dlebra1n", "grumbleeeeface noodlebraaaain", "a calm day"]
    extra = spark.createDataFrame([(5000 + i, t) for i, t in enumerate(hidden)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(marked.select("doc_id", "text").unionByName(extra), labels).collect()}
    assert min(scores[5001], scores[5002]) > 0.5 > scores[5003]
    assert toxicity.score_toxicity(odd, labels.limit(0)).where("score between 0 and 0.5").count() == odd.count()


def test_words_end_where_they_may_in_disguised_text():
    # Made-up disguises of two mild insults, under a letter model of a few plain sentences.
    plain = b" you are a moron and an idiot , i am not an idiot and he is a good man " * 20
    classes = toxicity._CLASS[np.frombuffer(plain, np.uint8)]
    counts = np.zeros((toxicity._CLASSES,) * 3)
    np.add.at(counts, (classes[:-2], classes[1:-1], classes[2:]), 1)
    decoder = toxicity.Decoder(toxicity.letter_model(counts))
    for text, word in [(b"you are a m o r o n", b"moron"), (b"u r a m-o-r-o-n", b"moron"), (b"you m o r o n i am not", b"moron"), (b"an idio7", b"idiot"),
                       (b"1d107", b"idiot"), (b"1d107!!", b"idiot"), (b"idiot!", b"idiot"), (b"idiot|moron", b"moron"), (b"idiiiiot!", b"idiot"), (b"a m0r0n 5", b"moron")]:
        assert b"=" + word in toxicity.text_features(text, decoder), text
    assert toxicity.text_features(b"good 1234567890 x" + b"1" * 10_000, decoder) >= {b"=good", b"=x"}


def test_secrets_equal_plain_searches(spark, odd):
    assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rng = random.Random(3)
    # Made-up pieces that look like credentials when they meet.
    pieces = ["token", "TOKEN", "pass", "password", "wd", " ", "=", ":", '"', "'", "abcdef", "0123456789abcdef" * 2, "AKIA",
              "ABCDEFGHIJKLMNOP12", "api_key", "İ", "ſecret", "secret", "K"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(s, secrets.KINDS.index(k), e) for k, s, e in secrets.find_secrets(text)] == sorted(want)
    payload = "a1B2" * 7 + "xy"  # made up; only its checksum is real
    token = f"ghp_{payload}{secrets.checksum62(payload)}"
    assert secrets.redact(f"x {token} y") == "x [SECRET] y" and not secrets.find_secrets(token[:-1] + ("0" if token[-1] != "0" else "1"))
    assert secrets.scan_secrets(odd).count() == odd.count()
    same_rows([tuple(r) for r in secrets.redact_secrets(odd).collect()], [tuple(r) for r in odd.collect()])


def test_preferences_render_the_common_turns_once(spark):
    pairs = {
        1: ([("user", "q"), ("assistant", "good"), ("user", "more")], [("user", "q"), ("assistant", "bad")]),
        2: ([("user", "q"), ("assistant", "a")], [("user", "q"), ("assistant", "a")]),  # alike to the end
        3: ([("user", None), (None, "x")], []),
        4: ([("system", "s"), ("user", "q"), ("assistant", "a")], [("system", "other"), ("user", "q"), ("assistant", "b")]),
    }
    rows = [(p, side, i, *turn) for p, sides in pairs.items() for side, turns in zip(("chosen", "rejected"), sides) for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:1], "pair_id long, side string, turn int, role string, text string")
    got = {(r.pair_id, r.part, r.turn): r for r in preferences.render_turns(turns).collect()}
    prompts = {p: sum(1 for k in got if k[:2] == (p, "prompt")) for p in pairs}
    assert prompts == {1: 1, 2: 1, 3: 0, 4: 0}
    good = got[1, "chosen", 1]
    assert good.rendered[good.n_masked:] == "good<|end|>\n"
    assert got[1, "chosen", 2].n_masked == len(got[1, "chosen", 2].rendered)
    assert {k for k in got if k[0] == 4} == {(4, s, t) for s in ("chosen", "rejected") for t in range(3)}


def test_pipeline_of_a_folder(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 100
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(f"n > {packing.SEQUENCE_TOKENS}").isEmpty()
