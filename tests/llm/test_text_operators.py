"""Encoding, quality, language, toxicity, secrets and archive records on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerbook.llm import bpe, language, quality, secrets, toxicity, warc

ODD = [None, "", " \n\t", "A <|endoftext|> b", "é é İΣς 中文 😀 x²", "a" * 5000, "the cat's 12 mats\r\nI'll " * 40]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_tokenizers_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    rows = [(i, t, "clash") for i, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, "doc_id int, text string, decoded string")
    for row in bpe.decode_ids(bpe.encode_texts(df, path), path).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert array("I", row.token_ids).tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["ab", "aeinrst", "theinands"])
def test_streaming_a_long_word_gives_the_tokens_of_the_whole(letters):
    codec = bpe.codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(letters)
    word = "".join(draw.choice(letters) for _ in range(3 * codec.window))
    assert list(codec.stream(word)) == codec.merge([*word[:-1], word[-1] + codec.word_end])


def _measured_by_hand(text):
    words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" ")]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_equal_a_plain_count(spark):
    draw = random.Random(3)
    texts = [None, "", "one", "a b c a b c", "x\nx\n\nx"]
    texts += [" ".join(draw.choice(["a", "b", "the", "é#", "\n"]) for _ in range(n)) for n in (5, 30, 80)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in quality.judge(quality.measure(df)).collect():
        got = (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words)
        assert got == _measured_by_hand(row.text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.kept and row.base_failed)


def test_languages_are_told_apart(spark):
    said = {"en": "the quick brown fox is with that house", "de": "der schnelle Fuchs ist nicht mit dem Haus", None: "le chat"}
    rows = [(i, f"{text} {i}", lang) for i in range(20) for lang, text in said.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    prototypes = language.learn(docs)
    assert list(prototypes) == ["de", "en"]
    asked = [(1, "this house is brown"), (2, "das Haus ist schnell"), (3, None), (4, "12 #"), (5, "x" * 3000)]
    found = language.identify(spark.createDataFrame(asked, "doc_id int, text string"), prototypes).collect()
    assert [r.lang_pred for r in found[:4]] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found) and found[2].score == 0
    assert language.identify(docs.limit(0), language.learn(docs.limit(0))).count() == 0


def test_toxic_words_are_found_anywhere_in_a_text(spark):
    draw = random.Random(5)
    plain = [f"word{c}{d}" for c in "abcdefgh" for d in "klmnop"]
    words = lambda n: [draw.choice(plain) for _ in range(n)]
    rows = []
    for i in range(400):
        text = words(30)
        if i % 4 == 0:
            text[draw.randrange(30)] = draw.choice(["idiot", "scum"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    net = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    long = words(5000)
    asked = [(1, " ".join([*long, "SCUM!", *long])), (2, " ".join(long)), (3, None), (4, "")]
    found = toxicity.score(spark.createDataFrame(asked, "doc_id int, text string"), net).collect()
    assert [r.predicted for r in found] == [1, 0, 0, 0]
    assert found[2].score == found[3].score
    untaught = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score(docs.select("doc_id", "text"), untaught).where("predicted = 1").count() == 0


def test_secrets_are_found_and_masked(spark):
    # All credentials here are made up.
    hexa = hashlib.sha1(b"made up").hexdigest()
    draw = random.Random(1)
    key = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(64))
    texts = [None, "", "é Password: abc123 x", "token=abc", f"😀 {hexa}", "AKIA" + "Z" * 16 + " AKIA12", f"see {key}."]
    texts += ["internationalizationofeverything donaudampfschifffahrtsgesellschaft"] * 20
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert rows[0] == rows[1] == rows[3] == []
    assert rows[2] == [("assign", 2, 18)] and rows[4] == [("hex", 2, 42)] and rows[5] == [("access", 0, 20)]
    assert rows[6] == [("random", 4, 68)] and not any(rows[i] for i in range(7, len(texts)))
    clean = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert clean[2] == "é [secret] x" and clean[6] == "see [secret]." and clean[0] is None and clean[7] == texts[7]


def test_a_rare_key_of_ordinary_length_is_found_among_names(spark):
    # The key is made up.
    draw = random.Random(12)
    key = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(32))
    words = "history price member window session missing ticker calendar backfill vendor answer request".split()
    names = ["_".join(draw.choice(words) for _ in range(5)) for _ in range(500)]
    names += ["".join(draw.choice(words).title() for _ in range(5)) for _ in range(500)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([key, *names])], "doc_id int, text string")
    found = secrets.find_secrets(docs).where("size(secrets) > 0").collect()
    assert [(r.doc_id, r.secrets[0].kind, r.secrets[0].end) for r in found] == [(0, "random", 32)]


def test_archive_records_refer_to_their_response(spark, scratch):
    page = '<title>A &amp; B</title><script>x</script><p>One<b>two</b><p>3 < 4<a href="/x">link</a><!-- no'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page.encode()
    rows = [("<urn:a>", "http://a/", "2027-01-01T00:00:00Z", None, block, 7), ("<urn:b>", None, None, "sha1:X", None, 8)]
    schema = "record_id string, target_uri string, date string, digest string, block binary, page_id int"
    made = warc.derive(spark.createDataFrame(rows, schema), keep=("page_id",)).collect()
    assert [(r.page_id, r.record_type, r.refers_to) for r in made] == [
        (7, "metadata", "<urn:a>"), (7, "conversion", "<urn:a>"), (8, "metadata", "<urn:b>"),
    ]
    assert made[1].block == "Onetwo\n3 < 4link" and made[1].source_digest == warc.digest(block)
    assert "title: A & B\r\noutlink: /x\r\n" in made[0].block and made[2].block == "source-digest: sha1:X\r\n"

    archive = b"".join(warc.serialize(r.asDict()) for r in made)
    read = list(warc.parse(archive))
    assert [b.decode() for _, b in read] == [r.block for r in made]
    assert read[1][0]["warc-refers-to"] == "<urn:a>" and read[1][0]["warc-block-digest"] == made[1].block_digest
    response = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: %d\r\n\r\n" % len(block)
    with open(f"{scratch}/one.warc", "wb") as file:
        file.write(response + block + b"\r\n\r\n" + archive[:0])
    assert [(r.record_id, bytes(r.block)) for r in warc.read_responses(spark, f"{scratch}/one.warc").collect()] == [("<urn:a>", block)]


def test_random_hypervectors_do_not_depend_on_the_batch():
    texts = ["the house", "ein Haus", None]
    together = language.bundles(texts)
    assert np.allclose(together, np.concatenate([language.bundles([t]) for t in texts]), atol=1e-6)


def test_copies_neither_hide_nor_outweigh_a_language(spark):
    few = [(f"das kleine Haus Nummer {n} steht dort", "de") for n in ("eins", "zwei", "drei")]
    many = [(f"the house with number {i} and {i * i} is there", "en") for i in range(300)]
    once = language.learn(spark.createDataFrame(few + many, "text string, lang string"), texts=30)
    copied = language.learn(spark.createDataFrame(few * 400 + many + many[:1] * 500, "text string, lang string"), texts=30)
    assert list(once) == list(copied) == ["de", "en"]
    assert all(np.allclose(once[name], copied[name], atol=1e-5) for name in once)
