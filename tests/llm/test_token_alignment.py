"""Alignment of two tokenizers against all pairs of tokens, compared one by one."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from made_up import data_folder, odd_texts
from sentencepiece import SentencePieceProcessor
from shelfmark.llm import token_alignment
from tokenizers import Tokenizer

TEXTS = odd_texts(3, "red unbelievable don't <s> <|endoftext|> 日本語 äöü 12345 x=y;z 🙂 <0x41> river") + ["plain words only", "plain words only", "a ▁ b", "a▁b"]


def sides(text):
    """(id, bytes) of each token on both sides, from the libraries and for the whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment.byte_of_letter()

    def of(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        same = {b"".join(x for _, x in side) for side in (left, right)} == {(" " + text).encode()}
        return (left, right) if text and same else ([], [])

    return of(text) if text is not None else of


def spans(tokens):
    at = 0
    for i, x in tokens:
        yield i, at, at + len(x)
        at += len(x)


def expected(texts):
    of, docs, held = sides(None), [], Counter()
    for text in texts:
        a, b = (list(spans(side)) for side in of(text or ""))
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 2000 else None
        if links is None:  # a long text: the same by walking both sides
            links, k = [], 0
            for i, s, e in a:
                while b[k][2] <= s:
                    k += 1
                m = k
                while m < len(b) and b[m][1] < e:
                    links.append((i, b[m][0]))
                    m += 1
        cuts = sorted({e for *_, e in a} & {f for *_, f in b})
        show = lambda side, lo, hi: ",".join(str(i) for i, s, e in side if lo < e <= hi)
        groups = None if len(a) > 2000 else ";".join(f"{show(a, lo, hi)}|{show(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
        docs.append((len(a), len(b), len(cuts), links, groups))
        held.update(set(links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n_cuts, len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), groups)
            for n_a, n_b, n_cuts, links, groups in docs]


@pytest.mark.parametrize("block", [1 << 21, 500])
def test_links_and_groups(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK", block)
    got = token_alignment.document_alignment(spark, data_folder(spark, scratch, TEXTS)).collect()
    want = expected(TEXTS)
    assert len(got) == len(TEXTS)
    for r in got:
        *counts, groups = want[r.doc_id]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum] == counts, TEXTS[r.doc_id]
        if groups is not None:
            assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert sum(not r.n_a for r in got) >= 3 and max(r.n_a for r in got) > 10_000


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    got = token_alignment.aligned(docs).select("doc_id", "n_a", "groups").collect()
    assert got[0] == got[1] and got[0].n_a == 2 and (got[2].n_a, got[2].groups) == (0, "")
    nothing = token_alignment.aligned(docs.where("false"))
    assert token_alignment.counted_links(nothing, token_alignment.pair_counts(nothing)).count() == 0
