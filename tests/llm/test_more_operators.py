"""Runs, phrases and neighbours against brute force, and texts unlike the usual ones for the other operators."""

from __future__ import annotations

import random
import sys
import re
import time
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm import decontamination, licenses, main_text, neighbours, periodic_runs, phrases, secrets, tokens


def plain_runs(words, least, exponent):
    """All runs by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if (length := end - start + period) >= max(least, exponent * period) and end > start:
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.randrange(4)):
            words = []
            while len(words) < rng.randrange(60):
                words += [rng.choice("abc") for _ in range(rng.randint(1, 5))] * rng.randint(1, 7)
            texts.append(words)
        least, exponent = rng.choice([2, 4, 6, 9]), rng.choice([2, 3, 4])
        assert periodic_runs.find_runs(texts, least, exponent) == [plain_runs(w, least, exponent) for w in texts]


def test_runs_of_odd_rows(spark):
    long = "a b " * 30_000
    rows = [(1, None), (2, ""), (3, "x\xa0y x\xa0y\tx\xa0y x\xa0y x\xa0y x\xa0y z"), (4, long), (4, long), (None, "No no no no no no no")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit(1))
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.scan_runs(docs).collect()]
    assert got == [
        (1, 0, [], ""), (2, 0, [], ""), (3, 7, [(0, 6, 1)], "x\xa0y z"), *[(4, 60_000, [(0, 60_000, 2)], "a b")] * 2, (None, 7, [(1, 6, 1)], "No no"),
    ]
    assert periodic_runs.scan_runs(docs.where("false")).count() == 0


def plain_phrases(rows, least, top):
    """Counts of all word sequences, scores in whole numbers, and a search of all longer phrases."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in common.items():
            longer = (q for q, b in common.items() if len(q) > len(p) and b >= a)
            if not any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                score, cut = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [50, phrases.CHUNK_WORDS])
def test_phrases_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    rng = random.Random(4)
    bits = ["a", "B", "b", "é", "x y", "of the", "\xa0", ".", " ", " \t", "\n", ", ", "Q"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(bits) + rng.choice(["", " "]) for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [(None, None), ("en", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("count", F.lit(1))
    for least, top in ((3, 2000), (10, 7)):
        assert sorted(tuple(r) for r in phrases.mine_phrases(docs, least, 5, top).collect()) == plain_phrases(rows, least, top)
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_tasks_hand_out_each_phrase_once(spark, monkeypatch):
    handed_out, in_chunks = [], phrases._in_chunks

    def recorded(*args):
        chunks = in_chunks(*args)
        handed_out.append(chunks.select(F.sum(F.size("count"))).first()[0])
        return chunks

    monkeypatch.setattr(phrases, "_in_chunks", recorded)
    docs = spark.createDataFrame([("en", "a b c d e f. " * 20)], "lang string, text string").coalesce(1)
    assert phrases.count_phrases(docs, 10).where("words > 0").count() == 6 + 5 + 4 + 3 + 2
    # Words and their total, then pairs and so on; none a second time for its text.
    assert handed_out == [7, 5, 4, 3, 2]


def test_neighbours_are_found_and_ordered(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 16))
    points = (centres[rng.integers(0, 20, 3000)] + 0.3 * rng.standard_normal((3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    points[100:400] = points[100]  # a group of copies
    points = points.astype(np.float32)
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (None, [1.0] * 16), (7, points[7].tolist())]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("score", F.lit(1))
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    exact, hits = points.astype(float), 0
    assert sorted(got) == list(range(0, 3000, 20))
    for query, found in got.items():
        scores = exact @ exact[query]
        assert len(found) == 20 and found == sorted(found) and query not in [i for _, i in found]
        assert np.allclose([-s for s, _ in found], scores[[i for _, i in found]], rtol=1e-12)
        best = sorted((-s, i) for i, s in enumerate(scores.round(12)) if i != query)[:20]
        hits += len({i for _, i in best} & {i for _, i in found})
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_token_ids_around_any_white_space():
    encoder, plain = tokens.encoder(tokens.default_tokenizer()), Tokenizer.from_file(tokens.default_tokenizer())
    plain.encode_special_tokens = True
    rng = random.Random(2)
    bits = ["a", "don't", "12", "é", "🙂", " ", "  ", "\n", "\t", "\xa0", "\r\n", "\x1c", "\x85", "​", "　", ".", "<|endoftext|>"]
    for text in ["a \xa0 \xa0 b", *("".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(5000))]:
        assert encoder.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_ids_of_all_letters_and_signs_that_are_split_by_rule():
    encoder, plain = tokens.encoder(tokens.default_tokenizer()), Tokenizer.from_file(tokens.default_tokenizer())
    plain.encode_special_tokens = True
    known = [c for c in map(chr, range(0x250)) if not tokens.OTHER.search(c)]
    assert len(known) > 400
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices([*known, *" \n'" * 30, "'re", "'LL"], k=60))
        assert encoder.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_known_words_with_other_punctuation_are_not_encoded_again():
    encoder, asked = tokens.Encoder(tokens.default_tokenizer()), []
    model = encoder.model
    encoder.model = SimpleNamespace(tokenize=lambda piece: asked.append(piece) or model.tokenize(piece))
    encoder.ids("so harbour, harbour. harbour; harbour! harbour")
    assert asked.count("\u0120harbour") == 1


def test_remembered_words_leave_room_for_other_work():
    encoder = tokens.Encoder(tokens.default_tokenizer())
    for start in range(0, 600_000, 50_000):
        encoder.ids(" ".join(f"w{i}" for i in range(start, start + 50_000)))
    held = sys.getsizeof(encoder.words) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in encoder.words.items())
    assert held < 70e6


@pytest.mark.parametrize("prose", [
    "Это обычный абзац русского текста, в котором рассказывается о том, как мы жили летом у моря и ловили рыбу.",
    "Questo è un paragrafo ordinario di un testo che racconta come abbiamo vissuto vicino al mare durante tutta l'estate.",
    "To jest zwykły akapit polskiego tekstu, który opowiada o tym, jak żyliśmy latem nad morzem i codziennie łowiliśmy ryby.",
    "这是一个普通的中文段落,讲述了我们夏天在海边生活以及每天钓鱼的故事,天气很好,大家都很高兴,晚上一起吃饭聊天。",
    "This is the first paragraph and it has enough of the words that one would expect in prose, as it is.",
    "Das ist der erste Absatz, und er hat genug von den Wörtern, die man in einem Text erwartet, wie er ist.",
])
def test_main_text_in_many_languages(prose):
    page = f"<ul class=menu><li><a href=x>Home</a></ul><h1>A title</h1><p>{prose}</p><p>{prose}</p><footer>Legal</footer>"
    assert main_text.main_text(page) == f"A title {prose} {prose}"


def test_main_text_keeps_code_and_linked_paragraphs():
    prose = "This is the first paragraph and it has enough of the words that one would expect in prose, as it is."
    code = "for (int i = 0; i < n; i++) { total += values[i] * weights[i]; print(total, i, values[i], weights[i]); }"
    assert main_text.main_text(f"<p>{prose}</p><pre>{code}</pre><p>{prose}</p>") == f"{prose} {code} {prose}"
    assert main_text.main_text(f"<article><p>{prose}</p><p><a href=x>{prose}</a></p></article>") == f"{prose} {prose}"
    start = time.perf_counter()
    assert main_text.main_text("<table>" + "<tr><td>cell" * 100_000).count("cell") == 100_000
    assert time.perf_counter() - start < 20


def test_addresses_and_identifiers_are_no_secrets():
    for text in (
        "https://en.wikipedia.org/wiki/List_of_2019_films_by_country", "/usr/local/lib/python3.11/site-packages/numpy/core/test_2d.py",
        "getUserAccountById2FromRemoteServer", "IMG_20190412_153022_HDR.jpg", "https://example.com/2021/03/14/how-to-build-a-house-in-30-days",
    ):
        assert secrets.redact(text) == text
    # These keys are invented.
    assert secrets.redact("https://a.org/reset?token_id=Zx9Qv7Lm2Rt8Wp4Ks6Yd1Bn3") == "https://a.org/reset?token_id=<SECRET>"
    assert secrets.redact("use ghp_a8Fk2LmQ9xZt4RvB7nWc1YpD3sHj6GuE0oXi now") == "use ghp_<SECRET> now"


def test_licenses_are_told_apart(spark):
    texts = {
        "This work is licensed under the GNU General Public License version 1": "",
        "This work is licensed under the GNU General Public License, version 3": "gpl-3",
        "This work is licensed under a Creative Commons Attribution NonCommercial License": "cc-by-nc",
        "You can redistribute it and/or change it under the terms of the GNU General Public License": "gpl",
        "you can redistribute it and or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "the software distributed under x the license and unless y law required or agreed by applicable to in writing": "",
    }
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    assert [r["labels"] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_leaks_with_names_at_the_start_of_sentences(spark):
    item = "John has 5 apples. Mary has 3 apples. Bob has 2 apples. How many apples do they have together?"
    texts = ["Anna has 7 apples. Peter has 9 apples. Tom has 4 apples. How many apples do they have together?", "The shop has apples. They have many."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert [r["doc_id"] for r in found.collect()] == [0]


def test_texts_without_signs_of_a_license_are_not_searched():
    """Every text with enough of a statement has a sign, whichever of its words are missing."""
    import re

    from rollcall.llm import licenses as li

    sign = re.compile(li.signs(li.PHRASES, li.STATEMENTS))
    assert not sign.search("Plain words of a text made up for this test")
    assert all(sign.search(phrase.upper().replace(" ", ", ")) for phrase in li.PHRASES)
    for statement in li.STATEMENTS:
        words = statement.split()
        signless = ["-" if sign.search(word) else word for word in words]
        grams = [signless[at : at + li.GRAM] for at in range(len(words) - li.GRAM + 1)]
        assert sum("-" not in gram for gram in grams) < li.COVERAGE * len(grams)
