"""The exact token count of every prefix of a text, so that no question about length needs a new encoding.

In byte-pair encoding, the tokens of a text without its last token are the
tokens of the shorter text. So dynamic programming finds the last token of each
prefix in turn: it is the one that can stand after the last token of the prefix
before it, and the count is that prefix's count plus one. Tokens are short, so a
position looks back a few characters only, and a word of any length takes linear
time.

The counts are those of the ``sentencepiece`` library for BPE models whose
normalizer only turns spaces into marks. Characters count as code points. A null
text counts as empty and has no token.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.batches import add_columns

#: What the library writes for a space; it also puts one before every text.
MARK = "▁"
#: Words remembered per Python worker, and the longest of them; beyond that number the memory starts afresh.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 48
#: Pairs of tokens of which it is remembered whether one can follow the other.
REMEMBERED_PAIRS = 2_000_000


class PrefixCounter:
    """Counts tokens by prefix for one model file. Not for sharing between threads."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in plain}
        words = [piece for piece in self.score if piece.strip(MARK)]
        probe = " ﬁ  A\tä "
        if (
            model.normalize(probe) != MARK + probe.replace(" ", MARK)
            or any(MARK in piece[1:] for piece in words)
            or len({self.score[piece] for piece in words}) < len(words)
            or not any(map(model.is_byte, range(model.vocab_size())))
        ):
            raise ValueError(f"{path}: not a BPE model with byte fallback over unchanged words")
        # Where a line ends no token goes on, so words are cut there too.
        line_end = "" if any("\n" in piece for piece in words) else "\n"
        self.words = regex.compile(f"{MARK}*[^{MARK}{line_end}]+|{MARK}+" + ("|\n" if line_end else ""))

        # Tokens by number: 0 is no token, 1 a character outside the vocabulary.
        self.tokens = ["", "\0", MARK, *(piece for piece in words if len(piece) == 1 or self.halves(piece))]
        self.number = {token: i for i, token in enumerate(self.tokens)}
        self.endings = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens[2:], 2):
            self.endings.add_word(token, (len(token), i))
        self.endings.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.remembered: dict[str, bytes] = {}
        self.marks, self.open_marks = [0], []

    @lru_cache(maxsize=1 << 17)
    def halves(self, token: str) -> list[str]:
        """The two tokens that join into ``token`` by the library's rule, best pair first; none if others join."""
        parts = list(token)
        while len(parts) > 2:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return []
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: int, token: int) -> bool:
        """Whether a token can come right after another one (0: at the start).

        Undoes the joins of both, the last one first, and looks whether their
        touching parts would have joined each other before that. Of equal pairs
        the left one joins first.
        """
        left, right, until, undone_right = self.tokens[before], self.tokens[token], -np.inf, False
        score = self.score
        while before > 1:
            joined = score.get(left + right)
            if joined is not None and (joined > until or (joined == until and undone_right)):
                return False
            if len(left) == len(right) == 1:
                break
            if len(right) == 1 or (len(left) > 1 and score[left] < score[right]):
                until, undone_right, left = score[left], False, self.halves(left)[1]
            else:
                until, undone_right, right = score[right], True, self.halves(right)[0]
        return True

    def count_marks(self, n: int) -> int:
        """The tokens of ``n`` marks in a row, which join from the left as far as the vocabulary goes."""
        while len(self.marks) <= n:
            parts = self.open_marks
            parts.append(1)
            while len(parts) > 1 and MARK * (parts[-2] + parts[-1]) in self.score:
                parts[-2:] = [parts[-2] + parts[-1]]
            self.marks.append(len(parts))
        return self.marks[n]

    def last_tokens(self, word: str) -> tuple[list[int], list[int]]:
        """For each prefix of a word, the number of its tokens and where the last of them starts."""
        counts, starts, last, pairs, settled = [0], [0], [0], self.pairs, 0
        for end, (length, token) in self.endings.iter(word):  # of tokens with one end, the longest first
            if end < settled:
                continue
            if end > settled:
                self._add_bytes(word[settled:end], counts, starts, last)
            start = end + 1 - length
            pair = last[start] << 32 | token
            allowed = pairs.get(pair)
            if allowed is None:
                if len(pairs) >= REMEMBERED_PAIRS:
                    pairs.clear()
                allowed = pairs[pair] = self.follows(last[start], token)
            if allowed:
                counts.append(counts[start] + 1)
                starts.append(start)
                last.append(token)
                settled = end + 1
        self._add_bytes(word[settled:], counts, starts, last)
        return counts, starts

    @staticmethod
    def _add_bytes(characters: str, counts: list[int], starts: list[int], last: list[int]) -> None:
        """Characters outside the vocabulary become their bytes, and nothing joins them."""
        for character in characters:
            starts.append(len(counts) - 1)
            counts.append(counts[-1] + len(character.encode("utf-8", "replace")))
            last.append(1)

    def steps(self, word: str) -> bytes:
        """By how much each character of marks and the word after them changes the count, as signed bytes."""
        if not word.startswith(MARK * 2):
            counts, _ = self.last_tokens(word)
        else:
            # Marks join each other last, so the word may first take the one before it.
            letters = word.lstrip(MARK)
            marks = len(word) - len(letters)
            counts = [self.count_marks(n) for n in range(marks + 1)]
            totals, starts = self.last_tokens(MARK + letters)
            alone = [False, True]  # whether that mark stays a token of its own
            for total, start in zip(totals[2:], starts[2:]):
                alone.append(alone[start])
                counts.append(total - alone[-1] + self.count_marks(marks - (not alone[-1])))
        return bytes([after - before & 255 for before, after in pairwise(counts)])

    def counts(self, text: str) -> np.ndarray:
        """The token count of each prefix of ``text``, from one character up to the whole text."""
        if not text:
            return np.zeros(0, np.int32)
        steps = []
        for word in self.words.findall(MARK + text.replace(" ", MARK)):
            found = self.remembered.get(word)
            if found is None:
                found = self.steps(word)
                if len(word) <= REMEMBERED_LENGTH:
                    if len(self.remembered) >= REMEMBERED_WORDS:
                        self.remembered.clear()
                    self.remembered[word] = found
            steps.append(found)
        return np.cumsum(np.frombuffer(b"".join(steps), np.int8), dtype=np.int32)[1:]


@lru_cache(maxsize=4)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of a file, kept with its remembered words while the process lives."""
    return PrefixCounter(path)


def add_prefix_counts(df: DataFrame, model: str, text: str = "text", counts: str = "prefix_tokens") -> DataFrame:
    """Add an array whose n-th element is the number of tokens of the text's first n characters.

    An empty or null text has an empty array. A column of ``df`` with the name ``counts`` is replaced.
    """

    def convert(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [prefix_counter(model).counts(t.as_py() or "") for t in batch.column(text)]
        ends = np.cumsum([0, *map(len, found)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))]

    return add_columns(df, {counts: "array<int>"}, convert, rows=64)


def tokens_up_to(counts: str, characters: Column | int | None = None) -> Column:
    """The tokens of the first ``characters`` of a text, or of the whole text, from its prefix counts."""
    size = F.size(counts)
    end = size if characters is None else F.least(size, F.lit(characters))
    return F.coalesce(F.get(counts, end - 1), F.lit(0)).cast("long")


def longest_prefix(counts: str, budget: Column | int) -> Column:
    """How many characters the longest prefix of at most ``budget`` tokens has.

    A longer prefix can have fewer tokens, so the last count within the budget decides.
    """
    fits = F.transform(F.reverse(counts), lambda n: n <= F.lit(budget))
    position = F.array_position(fits, F.lit(True))
    return F.when(position == 0, 0).otherwise(F.size(counts) - position + 1).cast("int")


def count_tokens(spark: SparkSession, tables_dir: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """The bytes and tokens of every document, and whether it has more tokens than a context of ``limit``."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = add_prefix_counts(docs.select("doc_id", n_bytes.alias("n_bytes"), "text"), model).select(
        "doc_id", "n_bytes", tokens_up_to("prefix_tokens").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
