"""Licences in texts: phrases by brute force, and rules that resolve each other."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import data_folder, odd_texts
from shelfmark.llm import license_scan

NOTICES = ["Released under the MIT License.", "see Apache License, Version 2.0", "CC BY-NC 4.0", "Apache License Version 20", "under the MIT\nLicense"]
TEXTS = [f"{t or ''}{notice}{(t or '')[::-1]} {notice}" if k % 2 else t
         for k, (t, notice) in enumerate(zip(odd_texts(2, "under the mit license apache version 2 cc by nc Ünder"), NOTICES * 20))]


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
             if words[i: i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_are_all_found(spark, scratch):
    got = license_scan.document_licenses(spark, data_folder(spark, scratch, TEXTS)).collect()
    assert len(got) == len(TEXTS) and sum(r.n_base for r in got) > 20
    for r in got:
        n, found = places(TEXTS[r.doc_id])
        assert (r.n_words, r.n_base) == (n, len(found))
        assert (r.first_word, r.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


@settings(max_examples=150, deadline=None)
@given(st.data())
def test_every_rule_needs_its_keyword(data):
    keyword, rule = data.draw(st.sampled_from([(k, r) for k, rules in license_scan.rules().items() for r in rules]))
    match = data.draw(st.from_regex(re.compile(rule.finds.pattern[len(rb"(?<![^ ])"): -len(rb"(?![^ ])")]), fullmatch=True))
    assert keyword in match.split(b" ")
    assert match == b" ".join(match.split(b" ")) and not re.search(rb"[\x21-\x2f\x3a-\x60]", match.replace(b"\n", b" ")) or b".{" in rule.finds.pattern


def labels(text):
    return [(label, level) for label, level, *_ in license_scan.scan(text.encode())[1]]


def test_stronger_findings_take_in_weaker_ones():
    assert labels("This is under the GNU General Public License, version 3 or later.") == [("gpl-3", 2)]
    assert labels("SPDX-License-Identifier: GPL-2.0-only") == [("gpl-2", 1)]
    assert labels("GPL or not") == [("gpl", 4)]
    assert labels("Use MPL 2.0, or the Zlib license. All rights reserved.") == [("mpl-2", 3), ("zlib", 3), ("proprietary", 4)]
    assert labels("licensed under CC BY-NC 4.0") == [("cc-by-nc", 2), ("cc-by-nc", 0)]
    assert labels("emitters under the limit of a license") == []


def test_long_lists_of_findings():
    n, found = license_scan.scan(b"gpl 3 0 " * 50_000)
    assert n == 150_000 and [f[2] for f in found] == list(range(0, n, 3))
    assert license_scan.strongest([]) == []


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "cc by nc"), (None, "cc by nc"), (1, None)], "doc_id long, text string")
    got = license_scan.license_findings(docs).collect()
    assert got[0] == got[1] and got[0].found[0].label == "cc-by-nc" and got[2].found == [] and got[2].n_words == 0
    assert license_scan.license_findings(docs.where("false")).count() == 0
