"""Secrets in texts: known shapes, and tokens that look randomly generated.

Three known shapes are always reported: values assigned to names like
``password`` (assign), cloud access keys (access) and long hexadecimal runs
(hex). Any other long token is tested for randomness. Its encoding is inferred
from its characters; then a chi-squared test compares how evenly it uses that
alphabet, a runs test how often it changes between its parts, and a serial test
how much one character tells about the next. A token is reported if the three
together agree with chance, and if together they are too unlikely for a word or
number of its length. The latter is decided for all texts at once, per class of
length, with a bound on the share of false discoveries (Benjamini-Hochberg over
binned p-values, so only their counts reach the driver).

Everything runs on built-in functions. Positions are code points, ends are
exclusive. A null text counts as empty. Repeated rows count as often as they
occur.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.graph import stored

#: Kind: pattern, group whose length counts, and the least length.
SHAPES = {
    "assign": (
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Encoding: its alphabet, and for the words or numbers that could be mistaken for it the chance that two, and three,
#: random characters are equal, and that neighbours differ in kind. Lower-case words share base64's alphabet, as do
#: names of several words, which change kind at each; numbers share that of hexadecimal.
ENCODINGS = {
    "hex": ("0123456789abcdef", 0.1, 0.01, 0.15),
    "HEX": ("0123456789ABCDEF", 0.1, 0.01, 0.15),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.07, 0.006, 0.15),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 0.07, 0.006, 0.3),
}
#: Runs of one kind of character.
KINDS = r"[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
#: How strongly neighbours in words and numbers are correlated by their place in the alphabet.
TEXT_SERIAL = 0.2
LENGTH_CLASSES = (32, 64)
FALSE_DISCOVERIES = 0.01
#: Tokens stay random unless the battery's joint p-value falls below this.
LEAST_CHANCE = 0.001
BINS_PER_DECADE = 10
#: Matches of a text handled together.
BLOCK = 256


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _blocks(items: Column) -> Column:
    """The array in pieces, so that no step over a piece grows with the whole."""
    starts = lambda items: F.filter(F.sequence(F.lit(1), F.size(items) + 1, F.lit(BLOCK)), lambda at: at <= F.size(items))
    return _let(items, lambda items: F.transform(starts(items), lambda at: F.slice(items, at, F.lit(BLOCK))))


def _running(values: Column, add) -> Column:
    """For each whole number of an array the result of ``add`` over 0 and all numbers before it."""

    def scan(some: Column, start: Column) -> Column:
        done = F.aggregate(some, F.array(start), lambda done, v: F.concat(done, F.array(add(F.element_at(done, -1), v))))
        return F.slice(done, F.lit(1), F.size(some))

    def joined(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), add))
        return F.flatten(F.zip_with(blocks, scan(whole, F.lit(0)), scan))

    return _let(_blocks(values), joined)


def _matches(text: Column, pattern: str, group: int, least: int, make) -> Column:
    """``make(start, match)`` for each match of the pattern whose group is long enough, in order."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def placed(parts: Column) -> Column:
        # The lengths before a match, added up, tell where it starts.
        lengths = F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0)))
        starts = _running(lengths, lambda a, b: a + b)
        return F.zip_with(
            parts, starts, lambda p, at: F.struct((at + F.length(p["gap"])).alias("at"), p["hit"].alias("hit"), p["value"].alias("value"))
        )

    found = F.filter(_let(parts, placed), lambda m: F.coalesce(F.length(m["value"]), F.lit(0)) >= least)
    return F.when(text.rlike(pattern), F.transform(found, lambda m: make(m["at"], m["hit"])))


def _span(rank: int, kind: str):
    return lambda start, hit: F.struct(
        start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(hit)).alias("end"), F.lit(kind).alias("kind")
    )


def _normal_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds z, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(0.07056) * F.pow(z, 3) + F.lit(1.5976) * z, F.lit(600.0))))


def randomness(token: Column) -> Column:
    """``word, chance``: how likely a word or number of that length looks as random, and how well the token fits chance.

    Tests use the exact means and variances for the token's length, so short tokens need no table of their own.
    """

    n = F.length(token).cast("double")
    characters = F.split(token, "")
    squares = F.aggregate(
        F.array_distinct(characters), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0))
    )

    def battery(alphabet: str, two: float, three: float, change: float) -> Column:
        k = float(min(len(alphabet), 64))
        text_chi = k * (1 + (n - 1) * two) - n
        text_spread = k / n * F.sqrt(
            2 * n * (n - 1) * two * (1 - two) + 4 * n * (n - 1) * (n - 2) * max(three - two * two, 1e-4)
        )
        changes = F.regexp_count(token, F.lit(KINDS)) - 1 - (n - 1) * change
        changing = changes / F.sqrt((n - 1) * change * (1 - change))

        middle = mean = (len(alphabet) + 1) / 2
        # One pass over neighbours: values below the middle, crossings of it, products, and squares.
        start = F.struct(
            F.lit(None).cast("double").alias("last"), *[F.lit(v).alias(name) for name, v in (("low", 0.0), ("runs", 1.0), ("xy", 0.0), ("xx", 0.0))]
        )
        passed = F.aggregate(
            F.transform(characters, lambda c: F.instr(F.lit(alphabet), c).cast("double")),
            start,
            lambda s, v: F.struct(
                v.alias("last"),
                (s["low"] + (v < middle).cast("double")).alias("low"),
                (s["runs"] + F.coalesce(((s["last"] < middle) != (v < middle)).cast("double"), F.lit(0.0))).alias("runs"),
                (s["xy"] + F.coalesce((s["last"] - mean) * (v - mean), F.lit(0.0))).alias("xy"),
                (s["xx"] + (v - mean) * (v - mean)).alias("xx"),
            ),
        )

        def scores(chi: Column, seen: Column) -> Column:
            """How far evenness, runs and serial correlation are from chance, and evenness from text."""
            expected = 2 * seen["low"] * (n - seen["low"]) / n
            spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-6)))
            return F.struct(
                ((chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)).alias("evenness"),
                F.when(expected > 1, (seen["runs"] - 1 - expected) / spread).otherwise(9.0).alias("runs"),
                (seen["xy"] / F.greatest(seen["xx"], F.lit(1e-6)) * F.sqrt(n)).alias("serial"),
                ((text_chi - chi) / text_spread).alias("even"),
            )

        def chances(z: Column) -> Column:
            joint = F.pow(F.greatest(z["evenness"], F.lit(0.0)), 2) + z["runs"] * z["runs"] + z["serial"] * z["serial"]
            # The cube root of a chi-squared value with three degrees of freedom is nearly normal.
            chance = _normal_tail((F.pow(joint / 3, 1 / 3) - (1 - 2 / 27)) / (2 / 27) ** 0.5)
            # Fisher's method: the product of three p-values, as its negative logarithm, has a gamma distribution.
            unlike_text = (z["even"], changing, TEXT_SERIAL * F.sqrt(n) - z["serial"])
            product = reduce(Column.__add__, [-F.log(_normal_tail(part)) for part in unlike_text])
            return F.struct(_let(product, lambda x: F.exp(-x) * (1 + x + x * x / 2)).alias("word"), chance.alias("chance"))

        return _let(squares * k / n - n, lambda chi: _let(passed, lambda seen: _let(scores(chi, seen), chances)))

    found = battery(*ENCODINGS["base64"])
    for name in ("base32", "HEX", "hex"):
        found = F.when(token.rlike(f"^[{ENCODINGS[name][0]}]+$"), battery(*ENCODINGS[name])).otherwise(found)
    return found


def _length_class(length: Column) -> Column:
    return reduce(Column.__add__, [(length >= bound).cast("int") for bound in LENGTH_CLASSES])


def _bin(p: Column) -> Column:
    """The p-value's bin, 0 for 1, rounded so that a bin never claims a smaller p-value than its members have."""
    return F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-30))) * BINS_PER_DECADE), F.lit(300)).cast("int")


def discovery_bins(tokens: DataFrame) -> dict[int, int]:
    """For each class of length the first bin that counts as a discovery; no entry where nothing does."""
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for row in tokens.groupBy("size", "bin").count().collect():
        counts[row["size"]][row["bin"]] = row["count"]
    first = {}
    for size, found in counts.items():
        total, rank = sum(found.values()), 0
        for b in sorted(found, reverse=True):
            rank += found[b]
            if 10 ** (-b / BINS_PER_DECADE) <= FALSE_DISCOVERIES * rank / total:
                first[size] = b
    return first


def find_secrets(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``secrets``: an array of ``start, rank, end, kind`` per text, in order; kinds are assign, access, hex, random."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    known = [_matches(body, *shape, _span(i, kind)) for i, (kind, shape) in enumerate(SHAPES.items())]
    tokens = _matches(body, TOKEN, 0, 20, lambda at, hit: F.struct(at.alias("start"), hit.alias("token")))
    kept = [f"`{c}`" for c in docs.columns if c not in ("secrets", "_tokens") and (keep_text or c != text)]
    found = docs.select(
        *kept, F.sort_array(F.concat(*[F.coalesce(k, none) for k in known])).alias("secrets"), tokens.alias("_tokens")
    )
    # Known shapes need no test. Both arrays are in order, so a block of tokens meets only the secrets within its reach.
    ends = lambda t: t["start"] + F.length(t["token"])
    meets = lambda first, last: F.filter("secrets", lambda s: (s["start"] < ends(last)) & (first["start"] < s["end"]))
    apart = F.flatten(
        F.transform(
            _blocks(F.coalesce("_tokens", F.array().cast("array<struct<start:int,token:string>>"))),
            lambda block: _let(
                meets(block[0], F.element_at(block, -1)),
                lambda near: F.filter(block, lambda t: ~F.exists(near, lambda s: (s["start"] < ends(t)) & (t["start"] < s["end"]))),
            ),
        )
    )
    tested = F.transform(
        apart, lambda t: F.struct(t["start"].alias("start"), F.length(t["token"]).alias("n"), randomness(t["token"]).alias("r"))
    )
    found = stored(found.withColumn("_tokens", tested), "secrets")

    each = found.select(F.explode("_tokens").alias("t"))
    first = discovery_bins(each.select(_length_class(F.col("t.n")).alias("size"), _bin(F.col("t.r.word")).alias("bin")))

    def discovered(t: Column) -> Column:
        by_class = [(_length_class(t["n"]) == size) & (_bin(t["r"]["word"]) >= b) for size, b in first.items()]
        return reduce(Column.__or__, by_class, F.lit(False)) & (t["r"]["chance"] >= LEAST_CHANCE)

    rank = len(SHAPES)
    random = F.transform(
        F.filter("_tokens", discovered),
        lambda t: F.struct(
            t["start"].alias("start"), F.lit(rank).alias("rank"), (t["start"] + t["n"]).alias("end"), F.lit("random").alias("kind")
        ),
    )
    both = F.sort_array(F.concat("secrets", F.coalesce(random, none)))
    return found.withColumn("secrets", both).drop("_tokens")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace each of the ``secrets`` in the text by a mark, overlapping ones by one; the column ``secrets`` goes."""
    ends = F.transform("secrets", lambda s: s["end"])
    # What stays before each mark: from where the secrets before it end.
    gaps = F.zip_with("secrets", _running(ends, lambda a, b: F.greatest(a, b)), lambda s, at: F.struct(at.alias("start"), s["start"].alias("end")))

    def kept(block: Column) -> Column:
        # Finding a place takes time in proportion to what lies before it, so each block is cut out first.
        first = block[0]["start"]
        part = F.substring(F.col(text), first + 1, F.element_at(block, -1)["end"] - first)
        cut = lambda part: F.transform(
            block, lambda g: F.concat(F.substring(part, g["start"] - first + 1, g["end"] - g["start"]), F.lit(mark))
        )
        return F.array_join(_let(part, cut), "")

    blocks = _blocks(F.filter(gaps, lambda g: g["end"] >= g["start"]))
    rest = F.substring(F.col(text), F.array_max(ends) + 1, F.length(text))
    clean = F.concat(F.array_join(F.transform(blocks, kept), ""), rest)
    return docs.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).drop("secrets")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts of the known shapes, a digest of their places, and all places."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, keep_text=False)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["rank"] < len(SHAPES))
    return found.select(
        "doc_id", *[count(k) for k in SHAPES], F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
