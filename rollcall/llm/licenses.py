"""License statements in texts, found by diagonal voting.

Rolling hashes of ``GRAM`` words are joined to the places of the same words in
license templates.  A hit votes for the diagonal ``place in the text - place in
the template``.  A diagonal that collects every gram of a template is an exact
occurrence; neighbouring diagonals together bear with inserted, left out and
changed words.  Such a span is verified: the template's grams are followed through it in
their order, and must cover enough of the template and all of the words that tell its
license from others.

Words are runs of a-z, 0-9 and characters beyond ASCII, with A-Z as a-z.
Everything is DataFrame functions: text is never handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import row_key
from rollcall.llm.storage import stored

#: Words of a rolling gram; no template is shorter.
GRAM = 3
#: Diagonals less than twice this far apart may belong to one occurrence.
DRIFT = 3
#: Share of a template's grams that an inexact occurrence must have.
COVERAGE = 0.6

#: Short phrases that name a license whenever they occur word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Statements that may occur with small changes; at most 63 grams each.
STATEMENTS = {
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike license": "cc-by-sa",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "unless required by applicable law or agreed to in writing software distributed under the license": "apache-2",
}

#: Words, at least a gram, that tell a license from its relatives.  A statement that has some of them must be found with them.
TELLING = (
    "license version 3",
    "license version 2",
    "the gnu general",
    "gnu lesser general",
    "mozilla public license",
    "commons attribution license",
    "commons attribution 4",
    "attribution sharealike license",
    "attribution sharealike 4",
    "attribution noncommercial license",
    "attribution noncommercial 4",
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between words, before A-Z are lower-cased.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """The words of a text, in order; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(f"({WORD})"))


def templates(phrases: dict[str, str], statements: dict[str, str]) -> list[tuple]:
    """Rows of ``template, label, exact, grams, needed, place, w0, w1, w2``; ``needed`` has a bit per telling gram."""
    rows = []
    for number, (text, label, exact) in enumerate(
        [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in statements.items()]
    ):
        parts = text.split()
        grams = [parts[at : at + GRAM] for at in range(len(parts) - GRAM + 1)]
        needed = sum(1 << at for at, gram in enumerate(grams) if " ".join(gram) in TELLING)
        rows += [(number, label, exact, len(grams), needed, at, *gram) for at, gram in enumerate(grams)]
    return rows


def signs(phrases: dict[str, str], statements: dict[str, str]) -> str:
    """A pattern that texts with an occurrence always match, and few others do.

    A phrase stands for itself.  Of a statement, the longest words are taken until
    the grams without any of them are too few for an occurrence.
    """
    found = {f"[{GAP}]+".join(text.split()) for text in phrases}
    for text in statements:
        parts = text.split()
        grams = [parts[at : at + GRAM] for at in range(len(parts) - GRAM + 1)]
        left, chosen = grams, set()
        for word in sorted(parts, key=len, reverse=True):
            if len(left) < COVERAGE * len(grams):
                break
            chosen.add(word)
            left = [gram for gram in left if word not in gram]
        found |= chosen
    return f"(?i){'|'.join(sorted(found))}"


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: dict[str, str] = STATEMENTS
) -> DataFrame:
    """Occurrences of license statements: ``row_key, label, exact, first_word, last_start, coverage``.

    One row per occurrence; ``row_key`` is :func:`~rollcall.llm.batches.row_key`
    of ``doc_id`` and ``text``, so repeated rows share their occurrences.
    Documents without any (null and empty texts too) have no row.
    """
    spark = docs.sparkSession
    names = ", ".join(f"t{i} string" for i in range(GRAM))
    # As many rows as the given templates have grams.
    grams = spark.createDataFrame(
        templates(phrases, statements),
        f"template int, label string, exact boolean, grams int, needed bigint, template_place int, {names}",
    ).withColumn("gram", F.xxhash64(*[f"t{i}" for i in range(GRAM)]))
    likely = docs.where(F.col("text").rlike(signs(phrases, statements)))
    placed = likely.select(row_key("doc_id", "text").alias("row_key"), words("text").alias("words")).select(
        "row_key", "words", F.posexplode("words").alias("place", "w0")
    )
    rolling = placed.where(F.col("place") <= F.size("words") - GRAM).select(
        "row_key", "place", "w0", *[F.get("words", F.col("place") + i).alias(f"w{i}") for i in range(1, GRAM)]
    )
    rolling = rolling.withColumn("gram", F.xxhash64(*[f"w{i}" for i in range(GRAM)]))
    same_words = [F.col(f"w{i}") == F.col(f"t{i}") for i in range(GRAM)]
    hits = rolling.join(F.broadcast(grams), "gram").where(_all(same_words))
    votes = (
        hits.withColumn("diagonal", F.col("place") - F.col("template_place"))
        .groupBy("row_key", "template", "label", "exact", "grams", "needed", "diagonal")
        # Places as bits: a repeated row casts no second vote.
        .agg(F.bit_or(F.expr("shiftleft(1L, template_place)")).alias("places"))
    )
    # Few rows, read by both branches below.
    votes = stored(votes, "license-votes")
    exact = votes.where(F.col("exact") & (F.bit_count("places") == F.col("grams"))).select(
        "row_key", "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("coverage")
    )
    return exact.unionByName(_merged(votes.where(~F.col("exact"))))


def _merged(votes: DataFrame) -> DataFrame:
    """Verified occurrences from neighbouring diagonals of one text and template."""
    # Two rows of bands, half a band apart, so that diagonals close to each other share one.
    bands = F.array(*[F.struct(F.lit(i).alias("kind"), F.floor((F.col("diagonal") + i * DRIFT) / (2 * DRIFT)).alias("n")) for i in (0, 1)])
    groups = votes.withColumn("band", F.explode(bands)).groupBy("row_key", "template", "label", "exact", "grams", "needed", "band")
    merged = groups.agg(
        F.bit_or("places").alias("places"),
        # One vote per diagonal: no more than a band is wide.
        F.collect_list(F.struct("diagonal", "places")).alias("votes"),
    ).where(F.bit_count("places") >= COVERAGE * F.col("grams"))
    # The template's grams in order, each at its first place after the one before.
    followed = F.expr("""
        aggregate(
            sequence(0, grams - 1),
            named_struct('start', cast(null as int), 'last', -1, 'places', 0L),
            (found, i) -> coalesce(
                get(transform(
                    slice(array_sort(filter(
                        transform(filter(votes, v -> getbit(v.places, i) = 1), v -> v.diagonal + i), at -> at > found.last
                    )), 1, 1),
                    at -> named_struct(
                        'start', coalesce(found.start, at - i), 'last', at, 'places', found.places | shiftleft(1L, i)
                    )
                ), 0),
                found
            )
        )
    """)
    merged = merged.withColumn("followed", followed).withColumn("coverage", F.bit_count("followed.places") / F.col("grams"))
    merged = merged.where(f"coverage >= {COVERAGE} and (followed.places & needed) = needed")
    # Of statements that begin at one place, such as two versions of a license, the one covered best.
    best = F.max_by(F.struct("label", "exact", "coverage"), F.struct("coverage", "grams", "label"))
    return merged.groupBy("row_key", F.col("followed.start").alias("start")).agg(best.alias("best")).select("row_key", "best.*", "start")


def _all(conditions: list[Column]) -> Column:
    first, *others = conditions
    for condition in others:
        first = first & condition
    return first


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every document with its number of words and what was found in it.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases; ``labels`` and ``score`` (the best coverage, 0 if none) of all
    statements.  Null and empty texts have no words and no labels.
    """
    found = find_licenses(docs).groupBy("row_key").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.regexp_count("text", F.lit(f"[^{GAP}]+")).alias("n_words"))
    return rows.join(found, "row_key", "left").select(
        "doc_id",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
