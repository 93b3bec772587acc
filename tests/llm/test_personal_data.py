"""Personal data in whole texts, by the query's own columns and against plain patterns; all of it is made up for the test."""

import hashlib
import random
import re

from made_up import data_folder, odd_texts
from pyspark.sql import functions as F
from shelfmark.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else False,
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if holds(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


WORDS = "a.b@c.de x@y @ 10.0.0.255 1.2.3.4.5 300.1.1.1 4111 1111 1111-1111 4111111111111111 +49 (30) 1234567 +1 2 ü@é.fr ü 🙂x@y.org +4111111111111111"


def test_entities_of_whole_texts(spark, scratch, monkeypatch):
    texts = odd_texts(8, WORDS, 60)
    texts[-1] = texts[-1][:20_000]
    for run in (128, 3):
        monkeypatch.setattr(personal_data, "RUN", run)
        got = personal_data.document_personal_data(spark, data_folder(spark, f"{scratch}/{run}", texts)).collect()
        assert len(got) == len(texts)
        for r in got:
            want = spans(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id]
            assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
            assert [s for s in r.spans.split(",") if s and not s.startswith("term")] == want


def test_replaced_spans_overlap_and_follow_each_other(spark, monkeypatch):
    draw, text = random.Random(1), "äbcdefghijklmnopqrstuvwxyz" * 3
    cases = [sorted((a := draw.randint(0, 77), draw.choice(["email", "card"]), min(78, a + draw.randint(1, 9))) for _ in range(draw.randint(0, 12)))
             for _ in range(40)]

    def plain(spans):
        at, out, blank = 0, "", list(text)
        for start, kind, end in spans:
            out += "" if start < at else text[at:start] + personal_data.GENERAL[kind]
            at = max(at, end)
            blank[start:end] = " " * (end - start)
        return out + text[at:], "".join(blank)

    rows = spark.createDataFrame([(k, text, c) for k, c in enumerate(cases)], "k int, text string, spans array<struct<start:int,kind:string,end:int>>")
    for run in (128, 2):
        monkeypatch.setattr(personal_data, "RUN", run)
        got = rows.select("k", personal_data.sanitised(F.col("text"), F.col("spans")), personal_data.blanked(F.col("text"), F.col("spans")))
        for k, clean, blank in got.collect():
            assert (clean, blank) == plain(cases[k]), cases[k]


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"person{i}@example.org" for i in range(40_000))
    row, = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.entities) == 40_000 and row.sanitised == " ".join(["[email]"] * 40_000)
