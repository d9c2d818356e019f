"""Rule-based quality filter: a threshold table compiled into Spark expressions.

Each document is measured once (length, symbols, stop words, repeated lines and
phrases) with built-in functions only, and each :class:`Rule` bounds one measure
or a ratio of two. No user function runs, and rows never leave their task.

A word is a run of characters other than ASCII white space; a null text has no
words and fails. Repeated documents are each judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words by language.
STOP_WORDS = {
    "de": "als auf das dem den der die ein eine für ist mit nicht sich und von zu".split(),
    "en": "a an and are as at be by for from in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las los no por que se su un una y".split(),
    "fr": "au dans de des du en est et la le les ou par pas pour que qui sur un une".split(),
}
WHITE = r"\x20\x09-\x0D"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """Documents pass while ``measure`` / ``per`` lies in [low, high]; without ``per``, the measure itself."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        # Compared without a division, so a zero count needs no case of its own.
        unit = F.col(self.per) if self.per else F.lit(1)
        bounds = [F.col(self.measure) >= self.low * unit] if self.low is not None else []
        bounds += [F.col(self.measure) <= self.high * unit] if self.high is not None else []
        return reduce(Column.__and__, bounds, F.lit(True))


#: Too short to judge, or mostly phrases said before.
BASE_RULES = (
    Rule("length", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
RULES = (
    Rule("word_length", "word_chars", per="n_words", low=2, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.3),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.05),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text as columns; the columns of ``df`` stay, but for those of the same names.

    ``n_repeat_words`` counts the words inside any run of three that the text
    says at least twice. Runs are found by sorting hashes with their positions;
    equal hashes are told apart by the words, so a collision changes nothing.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")
    kept = [c for c in df.columns if c not in added]
    body = F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r"))
    words = F.when(F.length(body) > 0, F.split(body, f"[{WHITE}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    df = df.select(
        *kept,
        words.alias("_words"),
        F.coalesce(lines, F.array().cast("array<string>")).alias("_lines"),
        F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
    )

    def run(i: Column) -> list[Column]:
        return [F.get("_words", i + k) for k in range(WINDOW)]

    starts = F.sequence(F.lit(0), F.size("_words") - WINDOW)
    df = df.select(
        "*",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(*sorted(set().union(*STOP_WORDS.values()))))).cast("long").alias("n_stop_words"),
        F.when(F.size("_words") >= WINDOW, F.transform(starts, lambda i: F.xxhash64(*run(i)))).alias("_hashes"),
    )
    runs = F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), F.array(*run(i)).alias("w"), i.alias("i")))
    df = df.withColumn(
        "_runs", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(runs))
    ).drop("_hashes")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce((a["h"] == b["h"]) & (a["w"] == b["w"]), F.lit(False))

    said_again = F.filter(
        "_runs", lambda r, j: same(r, F.get("_runs", j + 1)) | ((j > 0) & same(r, F.get("_runs", F.greatest(j - 1, F.lit(0)))))
    )
    df = df.withColumn("_at", F.sort_array(F.transform(said_again, lambda r: r["i"])))
    # Each run adds the words up to the next one's start, three at most.
    fresh = F.transform("_at", lambda at, j: F.coalesce(F.least(F.get("_at", j + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    repeated = F.aggregate(fresh, F.lit(0), lambda total, n: total + n)
    return df.select(*kept, *added[:-1], F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"))


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken_rules``, the names of the rules a document breaks."""
    passes = lambda these: reduce(Column.__and__, [r.passes() for r in these], F.lit(True))
    broken = F.array_compact(F.array(*[F.when(~r.passes(), r.name) for r in (*base, *rules)]))
    return measured.select(
        *[c for c in measured.columns if c not in ("base_failed", "kept", "broken_rules")],
        (~passes(base)).alias("base_failed"),
        passes((*base, *rules)).alias("kept"),
        broken.alias("broken_rules"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say which to keep for training, and which rules the others break."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge(measure(docs)).drop("text")
