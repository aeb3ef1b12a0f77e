"""Every text operator on nulls, empty and very long texts, repeated rows, clashing column names and empty tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from annospark.llm.chunk_encoding import encode_texts
from annospark.llm.exact_dedup import copies, without_copies
from annospark.llm.license_scan import default_rules, detect, scan_licenses
from annospark.llm.packing import pack
from annospark.llm.page_text import main_text
from annospark.llm.periodic_runs import periodic_runs
from annospark.llm.secret_scan import find_secrets, redact_secrets
from annospark.llm.sharding import assign_shards
from annospark.llm.simhash import near_duplicates, one_of_each_group
from annospark.llm.token_counts import count_tokens
from annospark.llm.toxicity import ToxicityModel, fit_toxicity, toxic_passages
from annospark.llm.vptree import nearest

# Names that the operators use for columns of their own.
CLASHING = ["fp", "row", "kept", "keep", "known", "found", "ids", "hash", "key", "bits", "word", "toxic", "component_id", "text_sha256"]
LONG = "the gnu general public license and password = hunter2hunter2 of " * 20_000
# Made up for the test: repeated rows, rows without an id, texts without words.
ROWS = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (3, None), (4, ""),
        (5, " \t\n"), (6, LONG), (7, "Straße 北京 \U0001f600 é  x"), (None, "mit license"), (None, None)]
IDS = Counter(i for i, _ in ROWS)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "licenses": scan_licenses,
    "shards": lambda df: assign_shards(df, limit=1000),
    "packing": lambda df: pack(df, _tokenizer("byte_bpe_50k.json")).where("start = 0"),
    "near_copies": near_duplicates,
    "encoding": lambda df: encode_texts(df, _tokenizer("word_bpe_49k.json")),
    "copies": copies,
    "secrets": find_secrets,
    "redaction": redact_secrets,
    "toxicity": lambda df: toxic_passages(df, ToxicityModel({"one": 9.0}, slope=1.0)),
    "token_counts": lambda df: count_tokens(df, _tokenizer("byte_bpe_50k.json")),
    "runs": periodic_runs,
    "pages": lambda df: main_text(df.withColumn("url", F.lit("not an address")), id_col="doc_id", html_col="text"),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").select("*", *(F.lit("x").alias(c) for c in CLASHING)).cache()


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(docs, name):
    assert Counter(r[0] for r in OPERATORS[name](docs).collect()) == IDS


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_license_places_in_a_long_text(docs):
    row = scan_licenses(docs).where("doc_id = 6").first()
    phrases = [d for d in row.detections if d.phrase]
    assert [d.first_word for d in phrases] == [9 * k + 1 for k in range(20_000)]
    assert not any(d.suppressed for d in phrases)


def test_suppressed_inside_an_earlier_detection(spark):
    row = scan_licenses(spark.createDataFrame([(1, "under the Apache License, Version 2.0; MIT License")], "doc_id long, text string")).first()
    assert [(d.label, d.first_word, d.suppressed) for d in row.detections if d.phrase] == [("apache", 2, True), ("mit", 7, True)]
    assert {d.label for d in row.detections if not d.suppressed} == {"apache-2.0", "mit"}


@pytest.mark.parametrize("text, label", [
    ("This is GPLv3 code", "gpl-3.0"), ("GNU GPL v2", "gpl-2.0"), ("under LGPL 2.1 or later", "lgpl-2.1"), ("the AGPL", "agpl"), ("MPL 2.0", "mpl-2.0"),
    ("licensed under Apache 2.0", "apache-2.0"), ("licensed under MIT", "mit"), ("Released under the BSD-3-Clause license", "bsd-3-clause"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2.1"),
    ("version 2 of the GNU General Public License", "gpl-2.0"), ("Academic Free License v2.1", "afl-2.1"), ("SPDX-License-Identifier: Zpl-2.1", "zpl-2.1"),
    ("Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.", "zlib"),
    ("You may not use this file except in compliance with the License.", "apache-2.0"), ("Ich fahre mit dem Zug", None), ("an Apache helicopter", None),
    ("License: MIT", "mit"), ('license = "MIT"', "mit"), ("an MIT-licensed library", "mit"), ('"license": "Apache-2.0",', "apache-2.0"),
    ("Apache 2.0.52 web server", None), ("BSD 2.11 was a Unix release", None), ("available for sale under Apache leader Geronimo", None)])
def test_short_names_notices_and_passages(text, label):
    rules = default_rules()
    found = {d["label"] for d in detect(text, rules, sorted({r.keyword for r in rules}))[1] if not d["suppressed"]}
    assert found == ({label} if label else set())


def test_equal_rows_and_rows_without_an_id(docs):
    kept = Counter((r.doc_id, r.text) for r in without_copies(docs).collect())
    assert kept == Counter([(2, ROWS[2][1]), (4, ""), (5, ROWS[5][1]), (6, LONG), (7, ROWS[7][1]), (None, "mit license")])
    assert without_copies(docs).columns == docs.columns


def test_texts_without_words_are_near_copies(docs):
    got = {r.doc_id: (r.fp, r.component_id) for r in near_duplicates(docs).collect()}
    assert got[3] == got[4] == got[5] == (0, 3) and got[2][1] == 1
    left = Counter(r.doc_id for r in one_of_each_group(docs).collect())
    assert left == Counter({1: 2, 3: 1, 6: 1, 7: 1, None: 2})
    assert one_of_each_group(docs).columns == docs.columns


def test_redaction_replaces_only_secrets(docs):
    got = {(r.doc_id, r.text) for r in redact_secrets(docs).collect()}
    want = {(i, t and t.replace("password = hunter2hunter2", "[secret]")) for i, t in ROWS}
    assert got == want and redact_secrets(docs).columns == docs.columns


def test_random_strings_are_secrets_and_names_are_not(spark):
    # Made-up keys among made-up names of the kind that programs hold.
    dice = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(dice.choices(letters, k=40)) for _ in range(200)]
    names = [f"{'test_' * (5 + k % 3)}value_{k}" for k in range(200)]
    rows = list(enumerate(f"see {x} here" for x in keys + names))
    got = {r.doc_id: len(r.spans) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] for i in range(200)) >= 190
    assert sum(got[i] for i in range(200, 400)) <= 10


def test_random_strings_after_equals_signs_in_addresses_and_in_quotes(spark):
    # Made-up keys and settings.
    dice = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(dice.choices(letters, k=43)) for _ in range(200)]
    forms = ("AWS_ACCESS={}", "https://files.example.org/a?sig={}&part=2", 'key "{}" here', "DATA={}=\n")
    names = [f"PATH={'test_' * (5 + k % 3)}value_{k}" for k in range(200)]
    rows = list(enumerate([forms[k % 4].format(x) for k, x in enumerate(keys)] + names))
    got = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k in range(4):
        assert sum(got[i] == forms[k].format("[secret]").replace("]=", "]") for i in range(k, 200, 4)) >= 45
    assert sum(got[i] != rows[i][1] for i in range(200, 400)) <= 10


def test_random_letters_are_secrets_and_long_words_and_numbers_are_not(spark):
    # Made-up keys without digits.
    dice = random.Random(5)
    lower = "abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(dice.choices(letters, k=n)) for n in (24, 40) for letters in (lower, lower.upper(), lower + lower.upper()) for _ in range(40)]
    ordinary = """internationalization counterrevolutionaries electroencephalograph uncharacteristically Geschwindigkeitsbegrenzung
        Rechtsschutzversicherung anticonstitutionnellement desafortunadamente_no get_user_information_by_name DatabaseConnectionFactory
        research/publications/overview -------------------- ____________________________ AWS_SECRET_ACCESS_KEY_NAME MAXIMUM_CONNECTION_COUNT
        otorhinolaryngologist interdisciplinary-research 00000000000000000000 20240131235959000000 12345678901234567890""".split()
    rows = list(enumerate(f"see {x} here" for x in keys + ordinary * 100))  # words outnumber keys, as in texts
    got = {r.doc_id: len(r.spans) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] for i in range(len(keys))) >= 0.95 * len(keys)
    assert [x for i, x in enumerate(ordinary) if got[len(keys) + i]] == []


def test_deep_and_broken_pages(spark):
    words = [f"w{k}" for k in range(3000)]
    rows = [(1, "<article>" + "".join(f"<div>{w}" for w in words)), (2, "<p>a &amp; b<p>c <b>d</b><nav>menu</nav><!-- never closed"),
            (3, "no markup < at all"), (4, "<article><h1>T</h1><p>a<br>b</p></article><footer>f")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.concat(F.lit("http://h"), "page_id"))
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert got == {1: "\n".join(words), 2: "a & b\nc d", 3: "no markup < at all", 4: "T\na b"}


def _main_text(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit("http://h/"))
    return [r.text for r in main_text(rows).orderBy("page_id").collect()]


def test_names_do_not_cost_the_article_or_its_headings(spark):
    long = "words of the article " * 20
    pages = [f'<div class="content-with-sidebar"><article class="post has-comments"><h1>T</h1><p>{long}</p></article></div>',
             f'<h1 class="page-header">T</h1><h2 id="related-work">R</h2><p>{long}</p><h2 id="search-results">S</h2><div class="ad">buy</div>',
             f'<div class="sidebar"><p>{long}</p></div><nav>menu</nav>']
    assert _main_text(spark, pages) == [f"T\n{long.strip()}", f"T\nR\n{long.strip()}\nS", long.strip()]


def test_text_beside_an_article_stays_unless_it_repeats_over_the_host(spark):
    text = lambda k, part: " ".join(f"{part}{k}x{i}" for i in range(30))
    pages = [f'<div class="c12"><h3>Go to</h3><ul><li>Home<li>About</ul></div><main><article><h2>Summary</h2><p>{text(k, "a")}</p></article>'
             f'<section>{text(k, "b")}</section></main><div class="c13">All rights with us</div>' for k in range(6)]
    assert _main_text(spark, pages) == [f"Summary\n{text(k, 'a')}\n{text(k, 'b')}" for k in range(6)]
    # Copies of one page are no template.
    assert _main_text(spark, [f"<div><p>{text(1, 'a')}</p></div>"] * 6) == [text(1, "a")] * 6


def test_vectors_that_take_no_part_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]),
            (9, []), (10, [0.0, 1.0]), (2, [2.0, 0.0]), (None, [1.0, 0.0]), (11, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("shard", F.lit("x"))
    got = {(r.query_id, r.rank): (r.vec_id, round(r.score, 12)) for r in nearest(vectors, vectors.where("vec_id in (1, 4, 5, 11)"), k=3).collect()}
    assert got == {(1, 1): (2, 1.0), (1, 2): (3, 1.0), (1, 3): (10, 0.0)}
    assert nearest(vectors.limit(0), vectors.limit(0)).collect() == []


def test_toxicity_without_labels_of_both_kinds(docs):
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    for given in (labels, labels.limit(0), labels.withColumn("toxic", F.lit(None).cast("int"))):
        model = fit_toxicity(docs, given)
        assert all(r.score < 0.01 and not r.passages for r in toxic_passages(docs, model).collect())


def test_few_ordinary_strings_and_most_random_keys_are_reported(spark):
    # Made-up strings of the kinds that texts hold, and made-up keys.
    dice = random.Random(5)
    names = ("user account manager service factory builder request response handler session event stream index table column value record "
             "config parser writer reader buffer channel message queue thread worker client server network").split()
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"
    pick = lambda letters, k: "".join(dice.choices(letters, k=k))
    kinds = {
        "number": lambda: "-".join(pick("0123456789", 4) for _ in range(dice.randint(5, 7))),
        "protein": lambda: pick("AACDDEEEFFGGGHIIIKKKLLLLMNNPPQQRRRSSSTTTVVVWYY", dice.randint(20, 200)),
        "name": lambda: "".join(w.title() for w in dice.choices(names, k=dice.randint(4, 7))),
        "path": lambda: "/".join(dice.choices(names, k=dice.randint(4, 7))),
        "key": lambda: pick(signs[:62], 32), "short key": lambda: pick(signs, 22), "hex key": lambda: pick("0123456789ABCDEF", 32)}
    rows = [(300 * i + k, f"see {make()} here") for i, make in enumerate(kinds.values()) for k in range(300)]
    got = Counter(r.doc_id // 300 for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans)
    assert all(got[i] >= 285 if "key" in kind else got[i] < 3 for i, kind in enumerate(kinds)), got


def test_what_else_a_corpus_holds_decides_on_a_doubtful_string(spark):
    # Made-up words, keys and a string that fails the tests as one random string in 32 does.
    dice, doubtful = random.Random(7), "auxauxentionmentment"
    keys = ["".join(dice.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24)) for _ in range(60)]
    words = ["internationalization", "get_user_information_by_name", "uncharacteristically"] * 20

    def reported(others: list[str], **rate: float) -> bool:
        rows = list(enumerate(f"see {x} here" for x in [doubtful, *others]))
        return any(r.doc_id == 0 and r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), **rate).collect())

    assert not reported(words) and reported(keys)
    assert reported(words, rate=0.001)
