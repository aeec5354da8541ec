"""Licence statements in texts: ordered signature rules behind a keyword filter.

Every licence of the table below yields one rule for each way of naming it, which makes some
hundreds of regular expressions.  Signatures written one by one find licence texts and standard
headers that do not name their licence in such a way.  Words may be parted by any white space and
comment marks.  A rule runs only on texts that hold its keyword.  Where
detections overlap, the rule of higher priority wins, and then the longer stretch; what lies
inside a winner is suppressed.  Three fixed phrases are always reported besides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from carefabric.llm.flat_text import ALPHANUMERIC_WORD, text_slices, word_bounds

# Label, keywords of which any naming holds one, pattern of the name; all in lower case.
_VERSION = r"(?:,? ?(?:version|v\.?) ?|[ -])"
LICENSES = (
    ("apache-2.0", "apache", rf"apache(?: software)?(?: license)?{_VERSION}2(?:\.0)?"),
    ("apache-1.1", "apache", rf"apache(?: software)?(?: license)?{_VERSION}1\.1"),
    ("mit", "mit|expat", r"(?:mit|expat)"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd[ -]2[ -]clause|2-clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|modified|revised) bsd|bsd[ -]3[ -]clause|3-clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd[ -]4[ -]clause|4-clause bsd)"),
    ("0bsd", "bsd", r"(?:zero[ -]clause bsd|0bsd)"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)?"),
    ("gpl-2.0", "gpl|general public", rf"(?:gnu )?(?:gpl|general public license){_VERSION}2(?:\.0)?"),
    ("gpl-3.0", "gpl|general public", rf"(?:gnu )?(?:gpl|general public license){_VERSION}3(?:\.0)?"),
    ("lgpl-2.1", "lgpl|lesser|library", rf"(?:gnu )?(?:lgpl|(?:lesser|library) general public license){_VERSION}2\.1"),
    ("lgpl-3.0", "lgpl|lesser", rf"(?:gnu )?(?:lgpl|lesser general public license){_VERSION}3(?:\.0)?"),
    ("agpl-3.0", "agpl|affero", rf"(?:gnu )?(?:agpl|affero general public license){_VERSION}3(?:\.0)?"),
    ("gfdl-1.3", "free doc", rf"(?:gnu )?free documentation license{_VERSION}1\.3"),
    ("mpl-1.1", "mpl|mozilla", rf"(?:mpl|mozilla public license){_VERSION}1\.1"),
    ("mpl-2.0", "mpl|mozilla", rf"(?:mpl|mozilla public license){_VERSION}2(?:\.0)?"),
    ("epl-1.0", "epl|eclipse", rf"(?:epl|eclipse public license){_VERSION}1(?:\.0)?"),
    ("epl-2.0", "epl|eclipse", rf"(?:epl|eclipse public license){_VERSION}2(?:\.0)?"),
    ("cddl-1.0", "cddl|common development", rf"(?:cddl|common development and distribution license){_VERSION}1(?:\.0)?"),
    ("eupl-1.2", "eupl|european union", rf"(?:eupl|european union public licen[cs]e){_VERSION}1\.2"),
    ("ms-pl", "ms-pl|microsoft", r"(?:ms-pl|microsoft public license)"),
    ("artistic-2.0", "artistic", rf"artistic(?: license)?{_VERSION}2(?:\.0)?"),
    ("bsl-1.0", "boost", rf"boost(?: software)?(?: license)?{_VERSION}1(?:\.0)?"),
    ("python-2.0", "python|psf", r"(?:python software foundation|psf)(?: license)?(?:[ -]2(?:\.0)?)?"),
    ("ofl-1.1", "ofl|open font", rf"(?:ofl|(?:sil )?open font license){_VERSION}1\.1"),
    ("odbl-1.0", "odbl|open database", rf"(?:odbl|open database license){_VERSION}1(?:\.0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0-1.0", "cc", r"(?:cc0|cc[ -]zero)(?:[ -]1\.0)?(?: universal)?"),
    *((f"cc-{terms}-{version}", "cc|creative",
       rf"(?:cc|creative commons)[ -](?:{terms}|{words})[ -](?:{version.replace('.', chr(92) + '.')}|international {version[0]})")
      for terms, words in (("by", "attribution"), ("by-sa", "attribution-sharealike"), ("by-nc", "attribution-noncommercial"),
                           ("by-nd", "attribution-noderivatives"), ("by-nc-sa", "attribution-noncommercial-sharealike"),
                           ("by-nc-nd", "attribution-noncommercial-noderivatives"))
      for version in ("2.0", "2.5", "3.0", "4.0")),
)
# Priority, confidence, keyword, pattern around a name.  Earlier ones are clearer statements.
STATEMENTS = (
    (6, 1.0, "spdx", r"spdx-license-identifier: ?{}"),
    (5, 0.95, "under", r"(?:licen[cs]ed|released|distributed|available|published|provided)(?: \w+)? under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (4, 0.9, "governed", r"governed by (?:the )?{}(?: licen[cs]e)?"),
    (3, 0.8, "see", r"see (?:the )?{} licen[cs]e"),
    (2, 0.7, "licen", r"{} licen[cs]e"),
    (1, 0.6, "licen", r"licen[cs]e: ?{}"),
)

OFFERS = frozenset(priority for priority, *_ in STATEMENTS)

# Priority, label, keyword, pattern of a licence's own text or standard header.
_BSD = "redistributions? and use in source and binary forms,? with or without modification,? (?:is|are) permitted provided that"
_CLAUSES = "(?:(?!this software is provided|redistributions? and use in source).)*?"   # up to the disclaimer
_FREELY = "permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"
_PUBLISHED = r",? as published by the free software foundation[;:,]? ?(?:either )?version"
SIGNATURES = (
    (7, "mit", "hereby", "permission is hereby granted, free of charge, to any person obtaining a copy of"),
    (7, "bsl-1.0", "hereby", "permission is hereby granted, free of charge, to any person or organization obtaining a copy of"),
    (8, "isc", "hereby", f"{_FREELY}, provided that the above copyright notice"),
    (7, "0bsd", "hereby", _FREELY),
    (9, "bsd-4-clause", "redistribution", f"{_BSD}{_CLAUSES}all advertising materials mentioning"),
    (8, "bsd-3-clause", "redistribution", f"{_BSD}{_CLAUSES}(?:neither the names? of|may not be used to endorse)"),
    (7, "bsd-2-clause", "redistribution", _BSD),
    (7, "zlib", "damages", "in no event will the authors? be held liable for any damages arising from the use of this software"),
    (7, "unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    (7, "wtfpl", "fuck", "do what the fuck you want to public license"),
    (7, "cc0-1.0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    (7, "ms-pl", "accompanying", "this license governs use of the accompanying software. if you use the software, you accept this license"),
    (7, "apache-2.0", "apache", r"apache license,? version 2\.0, january 2004"),
    (7, "mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license, v\. ?2\.0"),
    (7, "mpl-1.1", "mozilla", r"subject to the mozilla public license,? version 1\.1"),
    (7, "gfdl-1.3", "documentation", r"under the terms of the gnu free documentation license, version 1\.3"),
    *((7, f"{label}-{version}", "general", rf"gnu {name}general public license{_PUBLISHED} {re.escape(version.removesuffix('.0'))}(?:\.0)?(?!\.[0-9])")
      for label, name, versions in (("gpl", "", ("2.0", "3.0")), ("lgpl", "(?:lesser|library) ", ("2.0", "2.1", "3.0")), ("agpl", "affero ", ("3.0",)))
      for version in versions),
    *((7, label, "general", f"gnu {name}general public license version {dated}") for label, name, dated in (
        ("gpl-2.0", "", "2, june 1991"), ("gpl-3.0", "", "3, 29 june 2007"), ("lgpl-2.1", "lesser ", r"2\.1, february 1999"),
        ("lgpl-3.0", "lesser ", "3, 29 june 2007"), ("agpl-3.0", "affero ", "3, 19 november 2007"))),
    *((7, f"cc-{terms}-{version}", "creativecommons", rf"creativecommons\.org/licenses/{terms}/{re.escape(version)}")
      for terms in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd") for version in ("2.0", "2.5", "3.0", "4.0")),
    (7, "cc0-1.0", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0"),
)
# What may part two words: white space, also unbroken, with the marks of comments after it.
_BETWEEN = rb"(?:(?:\s|\xc2\xa0)(?:[\s*#/;%>|!-]|\xc2\xa0)*+)"

# Words that must stand one after another, whatever separates them.
PHRASES = ((("cc", "by"), "cc-by"), (("general", "public", "license"), "gpl"), (("all", "rights", "reserved"), "reserved"))
_WORD, _GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    confidence: float
    sign: bytes
    keywords: tuple[bytes, ...]
    pattern: re.Pattern


def _compiled(pattern: str) -> re.Pattern:
    spaced = pattern.replace("[ -]", "(?: |-)").encode().replace(b" ", _BETWEEN)
    return re.compile(rb"(?<![0-9a-z])" + spaced + rb"(?![0-9a-z])", re.S)


RULES = (
    *(Rule(label, priority, confidence, sign.encode(), tuple(k.encode() for k in keywords.split("|")), _compiled(statement.format(name)))
      for priority, confidence, sign, statement in STATEMENTS for label, keywords, name in LICENSES),
    *(Rule(label, priority, 1.0, sign.encode(), (sign.encode(),), _compiled(pattern)) for priority, label, sign, pattern in SIGNATURES))
# Further licences that a statement offers: "under the MIT License or the Apache License, Version 2.0".
FURTHER = re.compile(rb",?" + _BETWEEN + rb"?(?:(?:and/)?or|and(?=" + _BETWEEN + rb"the)|/)" + _BETWEEN + rb"?(?:under" + _BETWEEN + rb")?(?:the" + _BETWEEN + rb")?")
FURTHER_NAMES = tuple((label, _compiled(name + "(?: licen[cs]e)?")) for label, _, name in LICENSES)
RULE_SIGNS = tuple(dict.fromkeys(rule.sign for rule in RULES))
ENOUGH_SIGNS = frozenset(rule.sign for rule in RULES) - {b"see", b"licen"}   # the others need "licen" besides
NAME_KEYWORDS = tuple(dict.fromkeys(word for rule in RULES for word in rule.keywords))
PHRASE_RULES = tuple((words[0].encode(), words[-1].encode(), label,
                      re.compile(b"(?<!" + _WORD + b")" + _GAP.join(w.encode() for w in words) + b"(?!" + _WORD + b")"))
                     for words, label in PHRASES)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def detections(text: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of the statements in a lower-cased text that nothing suppresses."""
    signs = {sign for sign in RULE_SIGNS if sign in text}
    if not signs or b"licen" not in text and not signs & ENOUGH_SIGNS:
        return []
    words = {word for word in NAME_KEYWORDS if word in text}
    found = [(m.start(), m.end(), rule) for rule in RULES if rule.sign in signs and not words.isdisjoint(rule.keywords)
             for m in rule.pattern.finditer(text)]
    kept: list[tuple[int, int, Rule]] = []   # by start; they don't overlap, so only neighbours can reach a new one
    for start, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1], f[0], f[2].label)):
        k = bisect_left(kept, start, key=lambda f: f[0])
        if not (k and kept[k - 1][1] > start) and not (k < len(kept) and kept[k][0] < end):
            kept.insert(k, (start, end, rule))
    stated = []
    for k, (start, end, rule) in enumerate(kept):
        stated.append((start, end, rule))
        limit = kept[k + 1][0] if k + 1 < len(kept) else len(text)
        while rule.priority in OFFERS and (link := FURTHER.match(text, end)):
            named = [(m.end(), label) for label, name in FURTHER_NAMES if (m := name.match(text, link.end())) and m.end() <= limit]
            if not named:
                break
            end, label = max(named)
            stated.append((link.end(), end, replace(rule, label=label)))
    return stated


def find_licenses(docs: DataFrame) -> DataFrame:
    """docs with n_words, the phrases found and the licences stated in each whole text.

    phrases holds (label, word), the number of a phrase's first word; licenses holds (label,
    start, end, confidence) in UTF-8 bytes.  Null and empty texts have none, and columns of the
    three names are replaced.
    """
    phrase = T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType())])
    stated = T.StructType([T.StructField("label", T.StringType()), T.StructField("start", T.LongType()),
                           T.StructField("end", T.LongType()), T.StructField("confidence", T.DoubleType())])
    phrase_kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    stated_kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())]))
    names = ["n_words", "phrases", "licenses"]
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                starts, _, rows = word_bounds(data, offsets, ALPHANUMERIC_WORD)
                phrases, licenses = [], []
                for k in range(end - first):
                    text = data[offsets[k]:offsets[k + 1]].tobytes().translate(LOWER)
                    own = starts[rows[k]:rows[k + 1]] - offsets[k]
                    phrases.append([{"label": label, "word": int(np.searchsorted(own, m.start()))}
                                    for head, tail, label, pattern in PHRASE_RULES if head in text and tail in text
                                    for m in pattern.finditer(text)])
                    licenses.append([{"label": r.label, "start": a, "end": b, "confidence": r.confidence} for a, b, r in detections(text)])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, end - first).columns, pa.array(np.diff(rows)),
                     pa.array(phrases, phrase_kind), pa.array(licenses, stated_kind)], [*batch.schema.names, *names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                                              T.StructField("phrases", T.ArrayType(phrase)), T.StructField("licenses", T.ArrayType(stated))]))
