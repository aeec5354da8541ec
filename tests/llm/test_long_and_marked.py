"""Page furniture by class names, and long licence texts; pages and texts are made up for the tests."""

import random
import re
import tracemalloc

import pytest

from carefabric.llm.html_extraction import main_text
from carefabric.llm.licenses import detections, find_licenses
from carefabric.llm.personal_data import Rewritten, personal_data

NAMES = ["comment-list", "comment-body", "related-posts", "share-buttons", "ad-slot", "ad-container", "sidebar-left", "newsletter-signup", "footer-links"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("page", ["<body><article><h1>Title</h1>{}</article></body>", "<body><div class='post'><h1>Title</h1>{}</div></body>"])
def test_furniture_beside_the_article_is_left_out(page, name):
    story = "<p>The ward opens in <span class='share-of-year'>spring</span>.</p><p class='related-work'>It has forty beds.</p>"
    text = main_text(page.format(f"{story}<div class='{name}'><p>Not the story.</p></div><p>It is new.</p>"), None)
    assert text == "Title\nThe ward opens in spring.\nIt has forty beds.\nIt is new."


@pytest.mark.parametrize("name", ["sidebar-left-layout", "related-content"])
def test_a_wrapper_of_the_article_is_read(name):
    assert main_text(f"<body><div class='{name}'><p>The whole story.</p><p>And more.</p></div><div><p>x</p></div></body>", None).startswith("The whole story.\nAnd more.")


def test_a_long_licence_text_keeps_its_label(spark):
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    clauses = " the notice stays in place and" * 400
    end = " neither the name of the owner nor those of others may be used."
    docs = spark.createDataFrame([(1, start + clauses + end), (2, start + clauses)], "doc_id long, text string")
    found = {r["doc_id"]: {x["label"] for x in r["licenses"]} for r in find_licenses(docs).collect()}
    assert found == {1: {"bsd-3-clause"}, 2: {"bsd-2-clause"}}


def test_rewritten_positions_match_a_list_of_all_characters():
    draw = random.Random(3)
    rounds = [(re.compile("a+b"), lambda m: "x"), (re.compile("xc|d"), lambda m: "yyy"), (re.compile("y(?=c)|bb"), lambda m: ""), (re.compile("[ey]"), lambda m: m.group() * 2)]
    for _ in range(300):
        text = "".join(draw.choices("abcde", k=draw.randrange(30)))
        rewritten, source, now = Rewritten(text), [(k, k + 1) for k in range(len(text))], text
        for pattern, by in rounds:
            rewritten.replace(pattern, by)
            parts, kept, at = [], [], 0
            for m in pattern.finditer(now):
                parts += [now[at:m.start()], by(m)]
                kept += source[at:m.start()] + [(source[m.start()][0], source[m.end() - 1][1])] * len(by(m))
                at = m.end()
            now, source = "".join([*parts, now[at:]]), kept + source[at:]
        assert rewritten.text == now
        for start in range(len(now)):
            for end in range(start + 1, len(now) + 1):
                assert rewritten.source(start, end) == (source[start][0], source[end - 1][1])


def test_a_long_text_with_disguised_data_needs_little_memory():
    # Made-up addresses among dashes that look like other signs.
    text = "anna [at] example [dot] org – " + "word – " * 300_000 + " bob@exаmple.org"
    tracemalloc.start()
    found = personal_data(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(kind, text[start:end]) for kind, start, end, hidden in found if hidden] == [("email", "anna [at] example [dot] org"), ("email", "bob@exаmple.org")]
    assert peak < 30 * len(text)


def test_many_licence_lines_are_all_found():
    lines = 20_000
    found = detections(b"licensed under the mit license\nsee the isc license\n" * lines)
    assert [rule.label for _, _, rule in found] == ["mit", "isc"] * lines
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("text, labels", [
    ("licensed under the mit license or the apache license, version 2.0", ["mit", "apache-2.0"]),
    ("distributed under the terms of the mit license\n * and the apache license, version 2.0.", ["mit", "apache-2.0"]),
    ("spdx-license-identifier: apache-2.0 or mit or bsd-2-clause", ["apache-2.0", "mit", "bsd-2-clause"]),
    ("released under the isc license or later", ["isc"]),
    ("licensed under the mit license and mit students", ["mit"]),
    ("under the mit license or the isc license", ["mit", "isc"])])
def test_all_licences_on_offer_are_found(text, labels):
    assert [rule.label for _, _, rule in detections(text.encode())] == labels
