"""Tokens, secrets, shards, mixing and the learned scores on small made-up rows."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import tiktoken

import corpus_pipeline
from geolattice.llm import byte_bpe, quality_classifier, quality_rules, secret_scan, toxicity
from geolattice.llm.sharding import assign_shards
from geolattice.llm.source_mixing import mix_sources
from geolattice.llm.tables import stored

ODD = [None, "", " ", "\n\n \t x", "a" * 3000, "ab" * 900 + " zz", "日本 😀<|endoftext|>", "it's 12 é", " " * 500 + "x"]


def frame(spark, texts, **extra):
    names = "".join(f", {name} string" for name in extra)
    rows = [(i, text, *extra.values()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string{names}")


def test_tokens_match_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_bpe.codec(f.read()).rank
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    texts = ODD + ["".join(random.choices("ab \n'sé日1%", k=random.randint(1, 200))) for _ in range(100)]
    df = frame(spark, texts, token_ids="clash")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(df, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.token_ids == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode_texts(df.limit(0), path).count() == 0


def test_secrets(spark):
    # Made-up credentials, for this test only.
    body = "a1B2c3" * 5
    good = "ghp_" + body + secret_scan.checksum(body.encode()).decode()
    texts = [*ODD, f"é password = 'abcdef' {good} ghp_{'z' * 36}", "tokentoken=abc API_KEY: zzzzzz AKIA" + "A1" * 8 + " " + "0f" * 12]
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan_secrets(frame(spark, texts)).collect()}
    assert all(rows[i] == [] for i in range(4))
    assert rows[4] == [("hex", 0, 3000)] and rows[5] == [("hex", 0, 1800)]
    assert rows[len(ODD)] == [("assign", 2, 20), ("checksum", 22, 62)]
    assert [k for k, *_ in rows[len(ODD) + 1]] == ["assign", "access", "hex"]


def test_shards_are_even_and_gapless(spark):
    rows = assign_shards(frame(spark, [*ODD, *map(str, range(500))], shard="clash"), 16).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(ODD) + 500 and len(slots) == 16
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(frame(spark, ["x"]).limit(0)).count() == 0


def test_mixing_stays_within_one_block(spark):
    sizes = {"a": 600, "b": 300, None: 100}
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mix_sources(df, {"a": 6.0, "b": 3.0, None: 1.0}, block_rows=1, period=10).collect()
    assert [r.position for r in mixed] == list(range(1000))
    seen = Counter()
    for at, r in enumerate(mixed, 1):
        seen[r.source] += 1
        assert r.release <= r.slot < r.deadline
        assert all(abs(seen[s] - at * n / 1000) < 1 for s, n in sizes.items())
    assert mix_sources(df.limit(0)).count() == 0


def test_tokens_keep_the_mixed_order_over_several_files(spark):
    rows = [(i, f"text {i} " * (i % 7 + 1), "abc"[i % 10 // 5 + (i % 10 == 9)]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {r.doc_id: r.position for r in mix_sources(docs).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
        tokens = stored(corpus_pipeline.tokenize(spark, mixed, ""), "tokens")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 1 and len(tokens.inputFiles()) > 1
    assert {r.doc_id: r.position for r in tokens.collect()} == want
    assert all(r.decoded_sha256 == sha256(r.text.encode()).hexdigest() for r in tokens.collect())
    in_order = [r.position for file in sorted(tokens.inputFiles()) for r in spark.read.parquet(file).collect()]
    assert in_order == sorted(want.values())


def test_toxicity_learns_words_and_ignores_groups(spark):
    random.seed(4)
    plain = lambda: " ".join(random.choices("the of and to in is it as on by at".split(), k=30))
    sample = [(plain() + (" you nasty fool" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit_toxicity(sample)
    texts = [plain() + " nasty fool", plain(), plain() + " women and muslim people", None, ""]
    scores = [r.toxicity for r in toxicity.score_toxicity(frame(spark, texts, toxicity="clash"), model).collect()]
    assert scores[0] > 0.5 > max(scores[1:]) and abs(scores[2] - scores[1]) < 0.05
    assert toxicity.fit_toxicity([]).bias == pytest.approx(0.0)


def test_quality_models_tell_junk_from_prose(spark):
    random.seed(6)
    prose = lambda: " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(80))
    junk = lambda: " ".join("".join(random.choices("abcdefgh", k=5)) + "%%%" for _ in range(80))
    sample = [((junk if i % 4 == 0 else prose)(), int(i % 4 != 0)) for i in range(200)]
    texts = [prose(), junk(), "same words " * 60, None, "x\nx\n\n\na & b"]
    df = frame(spark, texts, n_words="clash")
    rows = quality_rules.apply_quality_rules(df, quality_rules.fit_quality_rule(sample)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, False, False, False, False]
    assert (rows[2].n_words, rows[2].n_repeat_words, rows[2].base_failed) == (120, 120, True)
    assert (rows[4].word_chars, rows[4].n_symbols, rows[4].n_dup_lines) == (5, 1, 1)
    model = quality_classifier.fit_quality(sample)
    scores = [r.quality for r in quality_classifier.score_quality(df, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > scores[1] and all(0 <= s <= 1 for s in scores)
