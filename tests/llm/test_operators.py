"""Corpus operators on small rows: brute force, exact round trips and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from rollcall.llm import (
    decontamination,
    language,
    licenses,
    main_text,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_store,
    tokens,
    winnowing,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Invented texts; the secrets in them are made up for the test.
LONG = "It was the best of times and the worst of times, said old Tom to his 12 friends. " * 300
ODD = [
    (None, "a row without an id", "en", None, None),
    (1, None, None, None, None),
    (2, "", "en", "s", 0),
    (3, "one", "en", "s", 3),
    (4, "  double  spaces\n\nand\ttabs 日本語 🙂  ", "en", "s", 1),
    (5, LONG, "en", "s", len(LONG)),
    (6, LONG, "en", "s", len(LONG)),
    (7, "token = abcdef123456 Released under the MIT License.", "en", "s", 9),
    (7, "token = abcdef123456 Released under the MIT License.", "en", "s", 9),
]


@pytest.fixture(scope="module")
def odd(spark):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame(ODD, DOCS).selectExpr("*", "'x' as label", "1 as length", "2 as slice").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_word_memory_gives_the_tokenizer_s_ids():
    encoder = tokens.encoder(tokens.default_tokenizer())
    for text in [t or "" for _, t, *_ in ODD] + ["a\n b \n  c ", "<|endoftext|> x", "don't  12ab", " ", "\t\t a"]:
        assert encoder.ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_store_round_trip(spark, odd, empty, scratch):
    path = tokens.default_tokenizer()
    token_store.write_token_store(odd, f"{scratch}/a", path)
    rows = token_store.read_documents(spark, f"{scratch}/a").orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7]
    assert [r["ids"] for r in rows] == [tokens.document_ids(path, t).tolist() for _, t, *_ in ODD]
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(r["ids"]) for r in rows[:-1])]).tolist()
    shard = spark.read.parquet(f"{scratch}/a").orderBy("part", "shard").first().asDict()
    whole = token_store.decode_range(shard, 0, shard["n_tokens"])
    assert token_store.decode_range(shard, 3, 9).tolist() == whole[3:9].tolist()
    token_store.write_token_store(empty, f"{scratch}/b", path)
    assert token_store.read_digests(spark, f"{scratch}/b").count() == 0


def test_repeated_passages_shrink_to_few_symbols():
    passage = np.random.default_rng(2).integers(0, token_store.FIRST_RULE, 500)
    for ids in (np.tile(passage, 200), np.tile(np.arange(500), 200), np.zeros(100_000, int)):
        ends = np.zeros(len(ids), bool)
        ends[499::500] = True
        symbols, ends, rules = token_store.compress(ids, ends)
        assert len(symbols) <= 1000 and ends.sum() == 200
        assert (token_store.decode(symbols, token_store.expansions(rules)) == ids).all()


def test_packing_places_every_piece(odd, empty):
    got = packing.pack_documents(odd, tokens.default_tokenizer(), capacity=256, keep_ids=True)
    rows = got.collect()
    by_sequence: dict = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        assert [p for p, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
        assert sum(n for _, n in places) <= 256
    assert sum(r["length"] for r in rows) == sum(len(tokens.document_ids(tokens.default_tokenizer(), t)) for _, t, *_ in ODD)
    assert packing.sequences(got).count() == len(by_sequence)
    assert packing.pack_documents(empty, tokens.default_tokenizer()).count() == 0


def test_near_duplicates_equal_brute_force(spark, empty):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(6)]
    texts = []
    for i in range(120):
        words = list(base[i % 6])
        for _ in range(rng.randrange(7)):
            words[rng.randrange(60)] = f"n{rng.randrange(9999)}"
        texts.append(" ".join(words))
    texts += [None, "", "alone", "Alone", texts[5]]
    sets = [set(near_duplicates.shingle_set(t, 2).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = near_duplicates.find_near_duplicates(docs, words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: top(i) for i in range(len(texts))}
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_winnowing_against_plain_windows():
    rng = random.Random(1)
    for _ in range(50):
        text = "".join(rng.choice("abé🙂") for _ in range(rng.randint(1, 60)))
        got = winnowing.fingerprint(text)
        grams = {text[p : p + winnowing.GRAM]: h for h, p in zip(got.hashes.tolist(), got.places.tolist(), strict=True)}
        again = winnowing.fingerprint(text + "tail of another text")
        assert got.likeness(got) == 1.0 and 0 <= got.likeness(again) <= 1 and grams
        # Every window keeps a place: no gap is wider than a window.
        assert max(np.diff(got.places), default=0) <= winnowing.WINDOW


def test_fingerprints_equal_minima_of_all_windows(odd, empty):
    for row in winnowing.fingerprint_documents(odd.where("doc_id < 5 or doc_id = 7")).collect():
        text = next(t for i, t, *_ in ODD if i == row["doc_id"]) or ""
        grams = [winnowing.fingerprint(text[i : i + winnowing.GRAM]).hashes[0] for i in range(max(len(text) - winnowing.GRAM + 1, min(len(text), 1)))]
        windows = [range(i, min(i + winnowing.WINDOW, len(grams))) for i in range(max(len(grams) - winnowing.WINDOW + 1, min(len(grams), 1)))]
        kept = sorted({min(window, key=lambda i: (grams[i], -i)) for window in windows})
        assert row["n_chars"] == len(text) and row["places"] == kept and row["hashes"] == [grams[i] for i in kept]
    assert winnowing.fingerprint_documents(empty).count() == 0


def test_leaks_with_other_numbers_and_names(spark, odd, empty):
    item = "Every day the farmer John picks 12 red apples and sells 5 kg of them to John at the old market."
    other = item.replace("John", "Mary").replace("12", "1,350").replace("5 kg", "7 lb")
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(20, f"Well then.\n{other} So it goes."), (21, item[:30])], "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    got = decontamination.find_leaks(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["consistency"]) for r in got] == [(20, 1, 1.0)]
    assert decontamination.find_leaks(empty, items).count() == 0


def test_leaks_among_several_versions(spark):
    item = "A baker sells {} loaves of bread each morning and {} cakes each night for {} coins in the old town."
    versions = [item.format(n, n + 1, n + 2) for n in range(10, 60, 10)]
    longer = [v.replace("bread each", "warm and fresh bread each") for v in versions[1:]]
    docs = spark.createDataFrame([(1, "\n".join(versions)), (2, "\n".join(longer))], "doc_id bigint, text string")
    got = decontamination.find_leaks(docs, spark.createDataFrame([(1, versions[0])], "item_id bigint, text string"))
    assert sorted(r["doc_id"] for r in got.collect()) == [1, 2]


def test_leaks_of_items_full_of_numbers(spark):
    series = "What number comes next in the series 2 4 8 16 32 64 128 256 512 1,024"
    items = spark.createDataFrame([(1, "Compute 12 + 7 - 3 * 4"), (2, series)], "item_id bigint, text string")
    texts = ["First compute 12 + 7 - 3 * 4 now", f"Well: {series}?", series.replace("2 4 8", "3 9 27"), "compute 1 + 7 - 3 * 4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = decontamination.find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 1), (1, 2), (2, 2)]


def test_main_text_rules():
    page = """<body><div id=header>Site</div><ul class="menu"><li><a href=x>Home</a></ul><h1>A title</h1>
    <p>This is the first paragraph &amp; it has enough of the words that one would expect in prose, as it is.
    <p>Short one.<div class="comments"><p>I like the idea of this.</div><footer>&copy; me</footer>"""
    text = main_text.main_text(page)
    assert text.startswith("A title This is the first paragraph & it") and text.endswith("Short one.")
    assert [main_text.main_text(p) for p in (None, "", "<", "<p>Hi</p>")] == ["", "", "<", "Hi"]


def test_main_text_inside_named_wrappers_and_forms():
    prose = "This is the first paragraph and it has enough of the words that one would expect in prose, as it is."
    reply = "I like the idea of this and it is one of the best that I have read in a long time, as it was. " * 3
    for page in (
        f"<body class='has-sidebar'><p>{prose}</p></body>",
        f"<div class='content no-comments'><p>{prose}</p></div><div class=sidebar>More</div>",
        f"<form action=x><nav><a href=y>Home</a></nav><p>{prose}</p></form>",
        f"<form><article><p>{prose}</p></article></form><div class=comments><p>{reply}</p></div>",
        f"<p>{prose}</p><div class=comments><p>{reply}</p></div>",
        f"<main><p>{prose}</p></main><div class=related><article><p>{reply}</p></article></div>",
        f"<p>{prose}</p><aside><article><p>{reply}</p></article></aside>",
    ):
        assert main_text.main_text(page) == prose


def test_secrets_and_redaction():
    # All of these are invented.
    assert secrets.find_secrets("x password: 'hunter22' y") == [(2, "assign", 21)]
    assert secrets.find_secrets("token: abc; see 550e8400-e29b-41d4-a716-446655440000") == []
    assert secrets.redact("key Zx9Qv7Lm2Rt8Wp4Ks6Yd1Bn3 end") == "key <SECRET> end"
    assert secrets.redact(None) is None and secrets.find_secrets("") == []


def test_licenses(odd, empty):
    got = {r["doc_id"]: r for r in licenses.scan_licenses(odd).collect()}
    assert (got[7]["base_labels"], got[7]["first_word"], got[7]["n_base"]) == ("mit", 3, 1)
    assert got[1]["n_words"] == 0 and got[5]["labels"] == "" and got[5]["score"] == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_quality_learns_held_out_rows(spark, odd, empty):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdef") * 3 + ("!!" if i % 3 == 0 else "") for _ in range(30))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.where("doc_id < 120").selectExpr("doc_id", "cast(doc_id % 3 != 0 as int) as label")
    weights = quality.train(docs, labels)
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, weights).collect()}
    assert all((found[i] >= 0.5) == (i % 3 != 0) for i in range(120, 200))
    assert quality.score(odd, weights).count() == len(ODD)
    assert (quality.train(empty, labels) == 0).all()


def test_language_gradients_and_odd_rows(odd, empty, monkeypatch):
    monkeypatch.setattr(language, "UPDATES", 60)
    texts = [b"the cat sat on the mat and the dog", "der Hund läuft über die Straße und".encode()] * 5
    weights = language.learn(texts, np.array([0, 1] * 5), 2)
    found = language.document_probabilities([*texts[:2], b"", texts[0] * 40], weights)
    assert found.argmax(1).tolist() == [0, 1, 0, 0] and found[2].sum() == 0
    rows = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, ["en", "de"], weights).collect()}
    assert rows[1] == rows[2] == "und" and rows[5] == "en"
    assert language.train(empty) == ([], {})


def test_stages_keep_columns_and_clean_rows(spark, odd):
    redacted = corpus_pipeline.redact_secrets(spark, odd, "")
    assert redacted.columns == corpus_pipeline.COLUMNS and redacted.count() == len(ODD)
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, "").collect()
    assert sorted((r["doc_id"] or 0) for r in kept) == [0, 1, 2, 3, 4, 5, 7]


def test_rows_that_share_an_id_are_dropped_by_their_text(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    texts = [(1, one), (2, one), (2, two), (3, three), (3, three + " end"), (4, two + " end"), (5, one), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts], DOCS)
    kept = sorted((r["doc_id"], r["text"][:1]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == [(1, "a"), (2, "b"), (3, "c"), (5, "")]
