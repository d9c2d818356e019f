"""Token counts by prefix against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tickerbook.llm.token_counts import PrefixCounter, add_prefix_counts, count_tokens, longest_prefix, tokens_up_to

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def odd_texts(library, n):
    """Texts made up for the test: pieces of the vocabulary between runs of spaces, rare signs and marks."""
    draw = random.Random(7)
    parts = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size(), 7)]
    parts += [" " * length for length in range(1, 40)] + ["\n", "\t", "é", "😀", "▁", "<s>", "<0x41>", "\0", "tttt", "####"] * 40
    return ["".join(draw.choices(parts, k=draw.randint(1, 7))) for _ in range(n)]


def test_every_prefix_has_the_count_of_the_library(library):
    counter = PrefixCounter(MODEL)
    for text in odd_texts(library, 400):
        assert counter.counts(text).tolist() == [len(library.encode(text[:end])) for end in range(1, len(text) + 1)], repr(text)


def test_a_word_without_end_takes_linear_time(library):
    text = "abcdefg" * 30_000
    assert PrefixCounter(MODEL).counts(text)[-1] == len(library.encode(text))


def test_budget_questions_need_no_encoding(spark, library):
    texts = ["", None, "x", *odd_texts(library, 60)]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, prefix_tokens string")
    counted = add_prefix_counts(df, MODEL).select(
        "text", tokens_up_to("prefix_tokens").alias("all"), tokens_up_to("prefix_tokens", 3).alias("three"), longest_prefix("prefix_tokens", 4).alias("fits")
    )
    for text, whole, three, fits in counted.collect():
        sizes = [len(library.encode((text or "")[:end])) for end in range(len(text or "") + 1)]
        assert (whole, three) == (sizes[-1], sizes[: 3 + 1][-1])
        assert fits == max(end for end, size in enumerate(sizes) if size <= 4)


def test_documents(spark, scratch, library):
    texts = [None, "", "one two three", "né " * 5000, "one two three"]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    df.write.parquet(f"{scratch}/documents.parquet")
    found = {tuple(row) for row in count_tokens(spark, scratch).collect()}
    sizes = [len(library.encode(t or "")) for t in texts]
    assert found == {(i, len((t or "").encode()), n, n > 4096) for i, (t, n) in enumerate(zip(texts, sizes))}
    assert any(row[3] for row in found)

    df.where(F.lit(False)).write.parquet(f"{scratch}/empty/documents.parquet")
    assert count_tokens(spark, f"{scratch}/empty").collect() == []
