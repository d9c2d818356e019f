"""Large values, long texts, clashing columns and encoded bodies, all made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import string

import corpus_pipeline
from tickerbook.llm import secrets, topk, warc


def test_large_components_are_scored_exactly(spark):
    draw = random.Random(1)
    for size in (2.0**25, 2.0**40):  # beyond doubles, and beyond 64 bits
        vectors = [[draw.choice([size, -size, 1.0]), draw.uniform(-9, 9), draw.uniform(-9, 9)] for _ in range(30)]
        df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        rows = topk.quantize(df, "vec_id", "embedding")
        steps = {r["id"]: r["v"] for r in rows.collect()}
        found = {(r["query_id"], r["rank"]): (r["score"], r["vec_id"]) for r in topk.top_k(rows, rows, 3).collect()}
        for own, query in steps.items():
            scores = sorted(((-sum(a * b for a, b in zip(query, v)), i) for i, v in steps.items() if i != own))[:3]
            for rank, (score, other) in enumerate(scores, 1):
                if abs(score) < 2**63:
                    assert found[own, rank] == (-score, other)
                else:
                    assert found[own, rank][0] == (2**63 - 1 if score < 0 else -(2**63))


def token(draw, length):
    return "".join(draw.choices(string.ascii_letters + string.digits, k=length))


def test_texts_with_many_secrets(spark):
    draw = random.Random(2)
    parts = [f"é password={token(draw, 9)} " if i % 3 else f"{token(draw, 30)} " for i in range(20_000)]
    docs = spark.createDataFrame([(0, "".join(parts)), (1, None), (2, "")], "doc_id long, text string")
    found = secrets.find_secrets(docs).where("doc_id = 0")
    spans = [(s["start"], s["end"]) for s in found.first()["secrets"] if s["kind"] == "assign"]
    assert spans == [m.span() for m in re.finditer(r"password=\w+", "".join(parts))]
    clean = secrets.redact(found).first()["text"]
    assert len(clean) < 20_000 * 31 and "password" not in clean and clean.startswith("[secret] é [secret] é [secret] [secret]")


def test_stages_keep_columns_that_clash_with_theirs(spark, scratch):
    extra = ["score", "predicted", "lang_pred", "secrets", "key", "doc", "component_id"]
    said = ("the quick brown fox is with that house", "you are a vile idiot and this is bad")
    draw = random.Random(3)
    texts = [f"{said[i % 2]} {' '.join(token(draw, 5) for _ in range(30))}" for i in range(60)] + ["password=abcdefgh is mine"]
    rows = [(i, text, "en", 1, *(f"{c}{i}" for c in extra)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{c} string" for c in extra))
    spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        found = kept.collect()
        assert found and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in extra)
        if name == "toxicity":
            assert {r["doc_id"] % 2 for r in found if r["doc_id"] < 60} == {0}
        if name == "secrets":
            assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in found}[60] == ("[secret] is mine", 16)
    packed = corpus_pipeline.pack_sequences(spark, docs, scratch)
    assert packed.select("doc_id").distinct().count() == 61


def test_encoded_bodies_become_text(spark, scratch):
    page = "<title>Prices</title><p>Bönds</p>".encode()
    chunks = lambda body: b"".join(b"%x;x=1\r\n%s\r\n" % (len(c), c) for c in (body[:7], body[7:])) + b"0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    blocks = [
        head + b"Transfer-Encoding: chunked\r\n\r\n" + chunks(page),
        head + b"Content-Encoding: gzip\r\n\r\n" + gzip.compress(page),
        head + b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks(gzip.compress(page)),
        head + b"Content-Encoding: gzip\r\n\r\n" + page,  # says it is compressed, but is not
    ]
    archive = b"".join(
        gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(b), b))
        for i, b in enumerate(blocks)
    )
    with open(f"{scratch}/all.warc.gz", "wb") as file:
        file.write(archive)
    made = warc.derive(warc.read_responses(spark, f"{scratch}/all.warc.gz")).where("record_type = 'conversion'").collect()
    assert [(r["refers_to"], r["block"]) for r in made] == [(f"<{i}>", "Bönds") for i in range(4)]
    assert len({hashlib.sha1(r["block_digest"].encode()).digest() for r in made}) == 1
