"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that its
predecessor kept: toxic ones go, then those without a letter, then all but one
of each group of near copies; secrets are masked; the rest is tokenized and
packed. ``run`` writes every stage to the shared work folder and reads it back,
so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm import language, packing, secrets, simhash, toxicity
from tickerbook.llm.graph import stored


def _apart(docs: DataFrame) -> DataFrame:
    """``doc, text``: the texts beside all other columns, packed so that none of them clashes with an operator's."""
    return docs.select(F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("doc"), "text")


def _whole(docs: DataFrame, like: DataFrame, **changed: Column) -> DataFrame:
    """The documents again, some of their columns changed."""
    kept = {c: F.col(c if c == "text" else f"doc.`{c}`") for c in like.columns}
    return docs.select(*[column.alias(c) for c, column in (kept | changed).items() if c in kept])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the classifier, trained on the labels, does not call toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~language.held_out())
    # The scorer replaces the text, so a second one goes along.
    twice = _apart(docs).withColumn("whole_text", F.col("text"))
    scored = toxicity.score(twice, toxicity.learn(docs.select("doc_id", "text"), labels))
    return _whole(scored.where("predicted = 0").withColumnRenamed("whole_text", "text"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that have a letter, and write the closest of the corpus's languages into them.

    Short texts score low in their own language too, so no score is too low to stay.
    """
    found = language.identify(_apart(docs), language.learn(docs.where(~language.held_out())))
    return _whole(found.where("lang_pred != 'und'"), docs, lang=F.col("lang_pred"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Every row gets a key of its own, so exactly one stays where ids are null or repeated; null ids come last.
    """
    key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), F.col("doc.doc_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = stored(_apart(docs).withColumn("key", key), "rows")
    groups = simhash.near_duplicates(rows, key="key")
    first = groups.where("key = component_id").select("key.row")
    return _whole(rows.join(first, rows["key.row"] == first["row"], "left_semi"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    clean = secrets.redact(secrets.find_secrets(_apart(docs)))
    return _whole(clean, docs, n_chars=F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack what is left; one row per piece of a document."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
