"""Texts with their middle moved, against a plain version for one text at a time."""

import hashlib
import re

from made_up import data_folder, odd_texts
from shelfmark.llm import fill_in_middle


def moved(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k: 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = odd_texts(1, "red green <P ><S> P> < <M> äöü 日本 river stone <X> stone") + ["P> begins like the end of a mark", "<", "S>"] * 20


def test_forms_and_texts(spark, scratch, monkeypatch):
    for block in (1 << 21, 300):
        monkeypatch.setattr(fill_in_middle, "BLOCK", block)
        folder = data_folder(spark, f"{scratch}/{block}", TEXTS)
        got = fill_in_middle.document_middles(spark, folder).collect()
        assert len(got) == len(TEXTS) and {r.form for r in got} == {"plain", "spm", "psm"}
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        for r in got:
            *counts, output = moved(r.doc_id, TEXTS[r.doc_id])
            assert [r.n, r.form, r.prefix_chars, r.middle_chars] == counts
            assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(TEXTS[r.doc_id] or ""))


def test_outputs_hold_the_parts_and_lead_back(spark):
    docs = spark.createDataFrame([(None, "one two three"), (None, "one two three"), (5, "a <P> b"), (5, None)], "doc_id long, text string")
    samples = fill_in_middle.fill_in_middle(docs, share=100, suffix_first=0)
    got = fill_in_middle.restored(samples).collect()
    assert sorted(r.text for r in got) == ["", "a <P> b", "one two three", "one two three"]
    assert [r.form for r in got] == ["psm", "psm", "plain", "plain"] and got[0] == got[1]
    assert fill_in_middle.restored(fill_in_middle.fill_in_middle(docs.where("doc_id < 0"))).count() == 0
