"""Corpus operators against plain brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carefabric.llm import (bpe, decontamination, html_extraction, language_id, licenses, line_dedup, near_dedup,
                            personal_data, quality, sharding)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string"
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def table(spark, texts):
    """Documents with ids from 0 and an extra column that no operator knows."""
    return spark.createDataFrame([(k, t, "en", "a", len(t or ""), "x") for k, t in enumerate(texts)], SCHEMA)


def sentence(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, repeated lines, a long text, and empty, blank and missing ones."""
    rng = random.Random(3)
    base = [sentence(rng, rng.randrange(1, 90)) for _ in range(40)]
    near = []
    for text in base[:15] * 3:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    return [*base, *near, *base[:5], *("\n".join(rng.sample(base, 3)) for _ in range(10)),
            sentence(rng, 20_000), "", None, " \n\t ", "One two", "one TWO", None]


@pytest.fixture(params=["usual blocks", "small blocks"])
def block_sizes(request, monkeypatch):
    if request.param == "small blocks":
        monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 3)
        monkeypatch.setattr(near_dedup, "BUCKET_ROWS", 3)
        monkeypatch.setattr(near_dedup, "BROADCAST_ROWS", 0)


def test_near_duplicates_match_all_pairs(spark, texts, block_sizes):
    def shingles(text):
        words = SPACED.findall(lower(text))
        return {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in label):
            break
    rows = near_dedup.near_duplicates(table(spark, texts), near_dedup.Settings(shingle_words=4)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        k: (len(s), label[k], label[k] == k) for k, s in enumerate(sets)}


def test_one_of_each_group_stays_without_ids_and_with_repeats(spark, texts):
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (7, text), (7, text), (None, "alone here"), (None, "alone here"), (9, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA.replace("_id string", "extra string"))
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(7, text), (None, "alone here"), (9, None)], key=str)


def test_repeated_lines_go_and_nothing_else(spark, texts):
    rng, base = random.Random(4), [f"f{k}" for k in range(10)]
    family = [" ".join(w if k not in other else f"{w}x{rng.randrange(3)}" for k, w in enumerate(base))
              for other in (rng.sample(range(10), rng.randrange(4)) for _ in range(120))]
    texts = [*texts, *family]   # many near copies, of which some resemble only copies that go themselves
    docs = table(spark, texts)
    result = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    lines = [(k, n, frozenset(SPACED.findall(line.lower()))) for k, t in enumerate(texts) if t is not None for n, line in enumerate(t.split("\n"))]
    removed = {(r["doc_id"], n) for r in line_dedup.repeated_lines(docs).collect() for n in r["removed"]}
    for place, (k, n, words) in enumerate(lines):
        earlier = [(j, m) for j, m, other in lines[:place] if words and other and 10 * len(words & other) >= 8 * len(words | other)]
        assert ((k, n) in removed) == bool(earlier)
    for k, text in enumerate(texts):
        kept = None if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if (k, n) not in removed)
        assert result[k]["text"] == kept


def test_common_words_come_after_rare_ones_in_a_large_vocabulary(spark):
    often, rare = "often", [f"w{k}" for k in range(200_000)]
    docs = table(spark, [" ".join(rare), " ".join([often] * 20)])
    line = F.lit(" ".join([often, *rare[:100]]))
    row = docs.select(line_dedup._word_set(line, line_dedup._rarity(docs)).alias("words"),
                      F.shiftrightunsigned(F.xxhash64(F.lit(often)), 7).alias("often")).first()
    assert len(row["words"]) == 101 and row["words"][-1] % (1 << 57) == row["often"]


def test_text_statistics(spark):
    rng = random.Random(5)
    texts = ["a b c a b c", "x\nx\n \n#*$ | x", "", None, "\n a  b", *(sentence(rng, n, 4) for n in range(40))]
    rows = quality.judge(table(spark, texts)).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words, places = SPACED.findall(text), defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        repeated = {k + i for found in places.values() if len(found) > 1 for k in found for i in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_outliers_are_rejected_and_clean_texts_stay(spark):
    rng = random.Random(6)
    clean = [sentence(rng, rng.randrange(60, 200), 5000) for _ in range(150)]
    junk = [" ".join(f"{w}$$$" for w in sentence(rng, 80, 5000).split()) for _ in range(20)]
    kept = {r["doc_id"] for r in quality.keep_good(table(spark, clean + junk)).collect()}
    assert kept == set(range(150))


def test_leaks_match_all_windows(spark):
    rng = random.Random(1)
    some = lambda n: " ".join(rng.choice(["a", "b", "C", "é", "d"]) for _ in range(n))
    docs = [some(rng.randrange(40)) for _ in range(150)] + [None, "--"]
    items = [some(n) for n in (0, 3, 7, 9, 14)] + [None]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for k, item in enumerate(map(words, items)):
        size = min(5, len(item))
        for at in range(len(item) - size + 1 if size else 0):
            windows[tuple(item[at:at + size])].add(str(k))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for r in decontamination.find_leaks(table(spark, docs), benchmark, 5).collect():
        text, hit, found = words(docs[r["doc_id"]]), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(text) - size + 1):
                if names := windows.get(tuple(text[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= names
        assert (r["n_words"], r["leaked_words"], r["leaked_items"]) == (len(text), sorted(hit), sorted(found))


def test_leaked_passages_are_cut_and_clean_texts_stay(spark):
    item = " ".join(f"q{k}" for k in range(12))
    rest = " ".join(f"w{k}" for k in range(30))
    docs = table(spark, [f"{rest} {item}! {rest}", item, rest, None, ""])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: r["text"] for r in decontamination.remove_leaks(docs, benchmark).collect()}
    assert found == {0: f"{rest} \n! {rest}", 2: rest, 3: None, 4: ""}


def test_token_ids_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    signs = [*map(chr, range(0x20, 0x250)), *" \n\t'", *"éßжя中😀  \x85½²"]
    texts = ["", None, "aaaaaaaaa", "a <|endoftext|>b!<|endoftext|>", "  \n x  ", "it's we'll",
             *("".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(300))]
    library = tokenizers.Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(table(spark, texts), path), path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == library.encode(text, add_special_tokens=False).ids
        assert r["decoded"] == text


@pytest.mark.parametrize("text, expected", [
    ("mail a.b@c.example.org, call +1 (555) 010-0199", ["a.b@c.example.org", "+1 (555) 010-0199"]),
    ("jane [at] mail (dot) example [dot] org", ["jane [at] mail (dot) example [dot] org"]),
    ("jаne＠example.org", ["jаne＠example.org"]),   # a Cyrillic letter and a full-width sign
    ("plus one five five five zero one zero zero one nine nine", ["plus one five five five zero one zero zero one nine nine"]),
    ("to jоhn.smith@example.com", ["jоhn.smith@example.com", "hn.smith@example.com"]),   # only the o is Cyrillic
    ("host one nine two dot one six eight dot one dot two zero, up", ["one nine two dot one six eight dot one dot two zero"]),
    ("host 192 dot one six eight dot 1 dot seven", ["192 dot one six eight dot 1 dot seven"]),
    ("host 10.0.0.300 or 10.0.0.3", ["10.0.0.3"]),
    ("look at the dot com era, one two three", []), ("", []), (None, []),
])
def test_personal_data_maps_back_to_the_source(text, expected):
    """Addresses and numbers are made up."""
    assert [text[start:end] for _, start, end, _ in personal_data.personal_data(text)] == expected


def test_long_unbroken_strings_are_read_once():
    assert personal_data.personal_data("a" * 300_000 + " x@y") == []


def test_licenses(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "This is CC-BY. cc, by", "ALL rights  reserved", None, "a licence to submit"]
    rows = {r["doc_id"]: r for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert [[s["label"] for s in rows[k]["licenses"]] for k in range(5)] == [["apache-2.0"], [], [], [], []]
    assert [(p["label"], p["word"]) for p in rows[1]["phrases"]] == [("cc-by", 2), ("cc-by", 4)]
    assert [(p["label"], p["word"]) for p in rows[2]["phrases"]] == [("reserved", 0)]


@pytest.mark.parametrize("text, expected", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", ["mit"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted, "
     "provided that the above\n * copyright notice", ["isc"]),
    ("{bsd} the following conditions are met: 1. 2. THIS SOFTWARE IS PROVIDED as is. Neither the name of", ["bsd-2-clause"]),
    ("{bsd} the following conditions are met: 1. 2. 3. Neither the name of X. THIS SOFTWARE IS PROVIDED", ["bsd-3-clause"]),
    ("{bsd} the following conditions are met: 3. All advertising materials mentioning X. 4. Neither the name of", ["bsd-4-clause"]),
    ("under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 3 of the License", ["gpl-3.0"]),
    ("the GNU Lesser General Public\n// License as published by the Free Software Foundation; either\n// version 2.1 of", ["lgpl-2.1"]),
    ("/* Licensed under the Apache\n * License, Version 2.0 */", ["apache-2.0"]),
    ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa-4.0"]),
    ("Permission is hereby granted to enter. Redistribution of wealth", []),
])
def test_licence_texts_and_wrapped_notices(text, expected):
    text = text.replace("{bsd}", "Redistribution and use in source and binary forms, with or without\n;; modification, are permitted provided that")
    assert [rule.label for _, _, rule in licenses.detections(text.lower().encode())] == expected


def test_shards_are_gapless_and_even_and_few_documents_move(spark, texts):
    docs = table(spark, [f"t{k}" for k in range(4001)])
    before = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(docs, 10).collect()}
    slots = defaultdict(list)
    for shard, slot in before.values():
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [400] * 9 + [401]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    after = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 11, slack=0.1).collect()}
    with_slack = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 10, slack=0.1).collect()}
    assert sum(after[k] != with_slack[k] for k in after) < 0.3 * len(after)


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    stems = {"aa": "ba be bi bo bu".split(), "bb": "ka ke ki ba bo".split()}
    make = lambda lang: " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(30))
    docs = spark.createDataFrame([(k, make(lang), lang) for k, lang in enumerate(["aa", "bb"] * 100)], "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 150"))
    rows = language_id.identify(docs.filter("doc_id >= 150"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    odd = language_id.identify(table(spark, [None, "", "12 + 3"]), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}


def test_main_text_of_pages(spark):
    page = ("<html><head><title>No</title></head><body><nav><ul><li>Menu</li></ul></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1>"
            "<p><b>First\n part.<br><p>Second <i>pa</i>rt.</p><div class='comments'><p>Me too</p></div></article><footer>&copy;</footer></body>")
    rows = [(1, "http://h.example/1", page), (2, None, None), (3, "http://h.example/2", ""), (4, "x", "<p>Only text")]
    pages = spark.createDataFrame([(*r, "kept") for r in rows], "page_id long, url string, html string, _path2 string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_text(pages).collect()}
    assert found == {1: "Title & more\nFirst part.\nSecond part.", 2: "", 3: "", 4: "Only text"}


@pytest.mark.parametrize("page, expected", [
    ("<article><h1>Title</h1><p>Lead</p><div class='body'><p>{long}</p></div></article>", "Title\nLead\n{long}"),
    ("<article><p>Before</p><table><tr><td>{long}</table><p>After</p></article>", "Before\n{long}\nAfter"),
    ("<div><h1>Title</h1><div class='text'><p>{long}</p></div></div>", "Title\n{long}"),
    ("<div class='content has-sidebar'><article><p>{long}</p></article><div class='sidebar'>Links</div></div>", "{long}"),
    ("<div class='content-sidebar-wrap'><main><p>{long}</p></main></div>", "{long}"),
    ("<div class='page-widget'><main><p>{long}</p><div class='comments'><article><p>Me too</p></article></div></main></div>", "{long}"),
    ("<form><p>{long}</p><div class='ad'><p>Buy</p></div></form>", "{long}"),
    ("<article><p>Short</p><div class='comments'><p>{long}</p></div></article>", "Short"),
])
def test_whole_articles_are_found(page, expected):
    long = "many words " * 30 + "end"
    page, expected = page.format(long=long), expected.format(long=long)
    own = html_extraction.main_container(html_extraction.text_blocks(page))
    assert html_extraction.main_text(page, own) == expected
    assert html_extraction.main_text(page, "/article/div.body") == expected   # where other pages have their text


def test_empty_tables(spark):
    docs = table(spark, ["x"]).filter("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = language_id.train(docs)
    for result in (near_dedup.keep_one_of_each(docs), line_dedup.remove_repeated_lines(docs), quality.keep_good(docs),
                   decontamination.remove_leaks(docs, benchmark), bpe.round_trip(docs), sharding.assign_shards(docs),
                   personal_data.find_personal_data(docs), licenses.find_licenses(docs), language_id.identify(docs, model)):
        assert result.count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, small):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    result = pipeline.run(spark, small)
    assert result.columns == [*docs.columns, "token_ids"]
    assert 0 < result.count() < docs.count()
    assert bpe.decode(result).filter(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0
