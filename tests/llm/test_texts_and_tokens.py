"""Personal data, quality rules, page texts, chats, archives and tokens on small made-up rows."""

import hashlib
import io
import os
import re
import zipfile
from collections import Counter

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmark.llm import byte_bpe, page_text, personal_data, preference_chats, quality_rules, token_files, web_archives

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " \n", "word", "it's  two   spaces\n\n and 12345!!", "x" * 3000, "ünï çødé 漢字 🙂́ á", "a b " * 5000, "<|endoftext|>"]


def test_entities_by_pattern(spark):
    # Made-up addresses and numbers.
    text = "ü a.b@c-d.org, x@y 1.2.3.4 300.1.1.1, 4539 5787 6362 1486 +1 (017) 555-7713 a@b.c_d@e.f 1.2.3.4.5.6.7.8"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: [(personal_data.KINDS[e.rank], text[e.start:e.end]) for e in r.entities] for r in personal_data.personal_data(rows).collect()}
    assert got == {1: [("email", "a.b@c-d.org"), ("ip", "1.2.3.4"), ("card", "4539 5787 6362 1486"), ("phone", "+1 (017) 555-7713"),
                       ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")], 2: [], 3: []}


def test_terms_that_reveal_an_entity(spark):
    """'zanzibar' and the colours are seen with the made-up address alone; 'mail' stands elsewhere too."""
    texts = [f"{w} mail zanzibar someone@made.up today {w}" for w in ("red", "green", "blue")]
    texts += [f"please mail the {w} parcel today" for w in ("tiny", "large", "heavy", "light", "round", "flat")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][t.start:t.end] for t in r.terms] for r in personal_data.personal_data(rows).collect()}
    assert got == {i: [w, "zanzibar", w] for i, w in enumerate(("red", "green", "blue"))} | {i: [] for i in range(3, 9)}


def test_sanitised_texts_hold_neither_entities_nor_revealing_terms(spark):
    # The address and the number are made up.
    texts = ["Zanzibar: mail a@b.org or +1 (017) 555-7713 today", "mail today or zanzibar", *["mail: today or"] * 2, "mail today or", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.sanitised for r in personal_data.personal_data(rows, threshold=0.5).collect()}
    assert got == {0: "[...]: mail [email] or [phone] today", 1: "mail today or [...]", 2: texts[2], 3: texts[3], 4: texts[4], 5: ""}


def test_one_text_is_enough_to_reveal_and_copies_count_once(spark):
    """The made-up number stands in one text, which has copies; 'parcel' stands in others too."""
    texts = ["call zanzibar parcel +1 (017) 555-7713"] * 5 + [f"the parcel {w}" for w in ("tiny", "large", "heavy", "light")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][t.start:t.end] for t in r.terms] for r in personal_data.personal_data(rows).collect()}
    assert got == {i: ["call", "zanzibar"] if i < 5 else [] for i in range(9)}


def test_revealing_terms_are_marked_in_whole_texts_and_without_the_entity(spark):
    """'zanzibar' stands far from the made-up address, twice, and once in a text without it."""
    texts = [f"Zanzibar {'mail ' * 40} someone@made.up {'today ' * 40} zanzibar {w}" for w in ("tiny", "large", "heavy") * 4]
    texts = [f"{t} {'today ' * i}" for i, t in enumerate(texts)] + ["only zanzibar today"]
    texts += [f"please mail the {w} parcel today {'x ' * i}" for i in range(50) for w in ("tiny", "large", "heavy")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][t.start:t.end] for t in r.terms] for r in personal_data.personal_data(rows).collect()}
    assert all(got[i] == (["Zanzibar", "zanzibar"] if i < 12 else ["zanzibar"] if i == 12 else []) for i in got)


def test_quality_counts_and_verdict(spark):
    good = "The river runs past the old mill, and nobody minds.\nIn spring the water rises above the lower stones."
    texts = [good, good + "\nHome | News | Shop | About us", "Home | News | Shop | About\n" * 9, "a b c d e f " * 9, *ODD]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    got = {r.doc_id: r.quality for r in quality_rules.line_rules(rows).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert [got[i].kept for i in range(4)] == [True, True, False, False]
    clean = quality_rules.clean_documents(rows)
    assert clean.columns == rows.columns and [tuple(r) for r in clean.orderBy("doc_id").collect()] == [(0, good, "own"), (1, good, "own")]


def test_page_text(spark):
    page = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies</p></div>
    <article><h1>Short</h1><div class=ad>Buy this now and save a lot of money today</div><p>One &amp;  two<p><b>three fo<i>u</i>r.
    <ul><li>five<li>six</ul><form><input>Name</form><section id="comments"><p>I like it</p></section></article><footer>(c)</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<nav>only a menu</nav>")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.page_texts(rows, page_text.learned_scores(rows)).collect()}
    assert got == {1: "Short\nOne & two\nthree four.\nfive\nsix", 2: "", 3: "", 4: ""}


def test_preference_pairs(spark):
    a, b = [("user", "hi"), ("assistant", "good"), ("user", "ok")], [("user", "hi"), ("assistant", "bad")]
    rows = spark.createDataFrame([(1, a, b), (2, a, a), (3, None, b)], "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    got = {r.pair_id: r for r in preference_chats.preference_examples(rows).collect()}
    one = got[1]
    assert one.shared_turns == 1 and one.prompt == "<|turn|>user\nhi<|end|>\n"
    assert [one.chosen[m.start:m.end] for m in one.chosen_mask] == ["good<|end|>\n"]
    assert [one.rejected[m.start:m.end] for m in one.rejected_mask] == ["bad<|end|>\n"]
    assert (got[2].shared_turns, got[2].chosen, got[2].rejected) == (3, "", "") and got[3].prompt == ""


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a b", "same"), (2, None, "same"), (3, "u", "ü" * 5000), (4, "u", None), (5, "u", ""), (6, "u", "a\r\n\r\nb")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.record_id: r for r in web_archives.read_packages(web_archives.write_packages(rows, scratch)).collect()}
    for n, _, html in pages:
        r, first = got[f"urn:page:{n}"], {1: 2, 4: 5}.get(n)
        assert r.payload_bytes == len((html or "").encode()) and r.refers_to == (first and f"urn:page:{first}")
        assert r.payload == (None if first else (html or "").encode())
    assert web_archives.read_packages(web_archives.write_packages(rows.limit(0), scratch)).count() == 0


def test_members_of_small_and_large_zip_files():
    for large in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            for name in ("one", "two"):
                with z.open(name, "w", force_zip64=large) as member:
                    member.write(name.encode() * 9)
            z.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        raw = out.getvalue()
        found = web_archives.stored_members(lambda a, n: raw[a:a + n], len(raw))
        assert {k: raw[a:a + n] for k, (a, n) in found.items()} == {"one": b"one" * 9, "two": b"two" * 9}


BPE = byte_bpe.ByteBpe(RANKS)
TIKTOKEN = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=BPE.ranks, special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab ethion\n\t's1.,é漢\x1c "), max_size=60) | st.text(max_size=40))
def test_byte_bpe_agrees_with_tiktoken(text):
    ids = BPE.encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == TIKTOKEN.encode_ordinary(text) and BPE.decode(ids) == text.encode()


def test_last_stage_decodes_its_ids(spark):
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.tokens(spark, rows, "").collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD)}


def test_long_pieces_merge_alike():
    for piece in (b"then" * 300, b"a" * 1000, "é".encode() * 400):
        assert BPE._merge_long(piece).tolist() == TIKTOKEN.encode_ordinary(piece.decode())


def test_special_tokens_are_told_by_case():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|ENDOFTEXT|> b", "<|EndOfText|>.", "x<|endoftext|>", "<|endoftext|>"]
    want = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in token_files.WordEncoder(path).encode(texts)] == want


def test_new_words_reach_the_tokenizer_in_short_texts():
    """Long texts take the tokenizer more time for each word; the words are made up."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, plain, lengths = token_files.WordEncoder(path), Tokenizer.from_file(path), []

    class Watched:
        def encode_batch_fast(self, texts, add_special_tokens):
            lengths.extend(len(t.split(" | ")) for t in texts)
            return plain.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    encoder.tokenizer = Watched()
    text = " ".join(f"{a}{b}n{mark}" for a in "abcdefghijklm" for b in "aeiou" for mark in ("", "$$", "'s", "7", "é", "|"))
    assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(lengths) > 10 and max(lengths) <= 20


def test_token_files_round_trip(spark, scratch):
    rows = spark.createDataFrame([(len(ODD) - i, t) for i, t in enumerate(ODD)], "doc_id long, text string").repartition(3)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for r in sorted(token_files.read_token_files(token_files.write_token_files(rows, scratch)).collect(), key=lambda r: r.doc_id):
        want = [*plain.encode(ODD[len(ODD) - r.doc_id] or "", add_special_tokens=False).ids, token_files.END]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.start == start
        start += len(want)
