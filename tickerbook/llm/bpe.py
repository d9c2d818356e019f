"""Byte-pair encoding as a streaming transducer, and its decoder.

A merge list decides every token after reading a bounded number of symbols
beyond it. :func:`sufficient_lookahead` computes that number from the list, so
a word of any length is encoded with constant memory: the encoder keeps a
window of symbols, merges it, and emits the tokens that end at least the
lookahead before the window's end, since nothing that follows can change them.
Decoding feeds ids to a state machine that holds back at most the bytes of one
unfinished character.

Both read tokenizer files in the JSON format of the ``tokenizers`` library
whose vocabulary is over byte symbols, and give its ids and texts exactly.
Null texts count as empty; the special tokens' strings in a text become their
ids, as the library does by default.
"""

from __future__ import annotations

import codecs
import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.batches import add_columns

#: How the byte-level pre-tokenizer splits a text when its file gives no pattern.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words remembered per Python worker; beyond that the memory starts afresh.
REMEMBERED_WORDS = 600_000
#: Texts are cut before white space into pieces of about this many characters.
PIECE_CHARS = 1 << 16
#: Beyond these characters, Unicode versions differ: the tokenizer's own normalizer and splitter take over.
UNUSUAL = regex.compile(r"[^\x00-ɏ‐-‧€]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else one from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], width: dict[str, int]) -> int:
    """How many symbols after a token settle it, for a merge list in order of rank.

    Take two texts that agree up to some point. While merges are applied in
    order of rank, their tokens agree up to a frontier that starts at that
    point. A merge (a, b) moves it left, by the width of a, only if a ends at
    the frontier and b begins there in one text. That b was built on the left
    by the tokens that earlier moves released, so the moves form a chain of
    merges of rising rank in which each right part has an earlier left part
    among its leftmost ancestors. The longest such chain bounds the frontier's
    way, and so what a token can still depend on.
    """
    reach: dict[str, int] = {}
    left_of: dict[str, str] = {}
    for left, right in merges:
        before, part = 0, right
        while part is not None:
            before = max(before, reach.get(part, 0))
            part = left_of.get(part)
        reach[left] = max(reach.get(left, 0), before + width[left])
        left_of[left + right] = left
    return max(reach.values(), default=0)


class Codec:
    """Encoder and decoder of one tokenizer file. Not for sharing between threads."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError(f"{path}: not a byte-level BPE vocabulary")
        self.path = path
        self.word_end = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {m: i for i, m in enumerate(merges)}
        self.symbols = byte_symbols()
        width = {s + end: 1 for s in self.symbols for end in {"", self.word_end}}
        for left, right in merges:
            if left not in width or right not in width or left + right in width:
                raise ValueError(f"{path}: merge {left!r} {right!r} does not build on earlier ones")
            width[left + right] = width[left] + width[right]
        self.lookahead = sufficient_lookahead(merges, width)
        self.window = 2 * self.lookahead + max(width.values())
        self.width = width

        parts = _flat(spec.get("normalizer"), "normalizers")
        self.lower = any(p["type"] == "Lowercase" for p in parts)
        self.compose = any(p["type"] == "NFC" for p in parts)
        patterns = [p["pattern"]["Regex"] for p in _flat(spec["pre_tokenizer"], "pretokenizers") if p["type"] == "Split"]
        self.words = regex.compile(patterns[0] if patterns else BYTE_LEVEL_WORDS)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.decodes_bytes = (spec.get("decoder") or {}).get("type") == "ByteLevel"
        self.remembered = _Memory(lambda word: self._pack(self.to_symbols(word)))
        self._mapped = _Memory(self._pack)

    def to_symbols(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() and " " not in word else "".join(
            [self.symbols[b] for b in word.encode("utf-8", "replace")]
        )

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges to a short run of symbols, the lowest rank first and from the left."""
        rank, last = self.rank.get, len(self.rank)
        ranks = [rank(pair, last) for pair in pairwise(parts)]
        while ranks and (best := min(ranks)) < last:
            i = ranks.index(best)
            del ranks[i]
            parts[i] = whole = parts[i] + parts.pop(i + 1)
            if i:
                ranks[i - 1] = rank((parts[i - 1], whole), last)
            if i < len(ranks):
                ranks[i] = rank((whole, parts[i + 1]), last)
        return parts

    def tokens(self, symbols: str) -> Iterable[str]:
        """The tokens of one word; those of a long one come as soon as no later symbol can change them."""
        if len(symbols) > self.window:
            return self.stream(symbols)
        return self.merge([*symbols[:-1], symbols[-1] + self.word_end]) if symbols else []

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of one word of any length, in constant memory."""
        source, window = iter(symbols), []
        while True:
            window += islice(source, self.window + 1 - len(window))
            if len(window) <= self.window:
                break
            # One symbol stays back: only the word's last one carries the end mark.
            room, done = len(window) - 1 - self.lookahead, 0
            for token in self.merge(window[:-1]):
                if done + self.width[token] > room:
                    break
                done += self.width[token]
                yield token
            del window[:done]
        if window:
            window[-1] += self.word_end
            yield from self.merge(window)

    def _pack(self, symbols: str) -> bytes:
        ids = array("I", [self.vocab[t] for t in self.tokens(symbols)])
        return _little_endian(ids).tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's ids as little-endian unsigned 32-bit integers, piece by piece."""
        parts = self.special_text.split(text) if self.special_text else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield self.special[part].to_bytes(4, "little")
                continue
            for piece in _pieces(part):
                if UNUSUAL.search(piece):
                    yield b"".join([self._mapped[w] for w in self._library_words(piece)])
                    continue
                if self.compose and not piece.isascii():
                    piece = unicodedata.normalize("NFC", piece)
                yield b"".join(map(self.remembered.__getitem__, self.words.findall(piece.lower() if self.lower else piece)))

    def _library_words(self, piece: str) -> list[str]:
        library = _library(self.path)
        if library.normalizer is not None:
            piece = library.normalizer.normalize_str(piece)
        return [word for word, _ in library.pre_tokenizer.pre_tokenize_str(piece)]

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ids, piece by piece; bytes of an unfinished character wait for the next id."""
        ids = iter(ids)
        if not self.decodes_bytes:  # such files name no decoder: their tokens are joined by spaces
            first = True
            while piece := list(map(self._texts.__getitem__, islice(ids, PIECE_CHARS))):
                yield ("" if first else " ") + " ".join(piece)
                first = False
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        while piece := list(map(self._bytes.__getitem__, islice(ids, PIECE_CHARS))):
            yield state.decode(b"".join(piece))
        yield state.decode(b"", final=True)

    @property
    def _texts(self) -> dict[int, str]:
        if "texts" not in self.__dict__:
            self.texts = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        return self.texts

    @property
    def _bytes(self) -> dict[int, bytes]:
        if "bytes" not in self.__dict__:
            byte = {s: b for b, s in enumerate(self.symbols)}
            self.bytes = {i: bytes(byte[c] for c in t) for t, i in self.vocab.items()}
            self.bytes |= {i: t.encode() for t, i in self.special.items()}
        return self.bytes


class _Memory(dict):
    """Results of a function by argument, for a bounded number of arguments."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[key] = self.function(key)
        return value


def _flat(part: dict | None, members: str) -> list[dict]:
    return [] if part is None else part.get(members, [part])


def _little_endian(ids: array) -> array:
    if sys.byteorder == "big":
        ids.byteswap()
    return ids


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text where no word can span the cut: after a non-space, before a space, tab or line end."""
    start, cut = 0, regex.compile(r"(?<=\S)[ \t\n]")
    while len(text) - start > PIECE_CHARS and (found := cut.search(text, start + PIECE_CHARS)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:] if start else text


@lru_cache(maxsize=4)
def _library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=4)
def codec(path: str) -> Codec:
    """The codec of a file, kept with its remembered words while the process lives."""
    return Codec(path)


@lru_cache(maxsize=4)
def quick_codec(path: str) -> Codec:
    """The same codec with new words merged by the tiktoken library, for byte-level files without word ends.

    It gives the same ids where ids follow the order of the merges.
    """
    import tiktoken

    made = Codec(path)
    ids = [made.vocab[a + b] for a, b in made.rank]
    if made.word_end or ids != sorted(ids):
        return made
    ranks = {text: i for i, text in made._bytes.items() if i not in made.special.values()}
    library = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    made.remembered = _Memory(lambda word: _little_endian(array("I", library.encode_ordinary(word))).tobytes())
    return made


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of each text as binary: little-endian unsigned 32-bit integers; a null text has none."""

    def convert(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = codec(tokenizer).encode
        return [pa.array((b"".join(encode(t.as_py() or "")) for t in batch.column(text)), pa.binary())]

    return add_columns(df, {ids: "binary"}, convert)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's packed ids; null ids give an empty text."""

    def convert(batch: pa.RecordBatch) -> list[pa.Array]:
        packed = (_little_endian(array("I", p.as_py() or b"")) for p in batch.column(ids))
        return [pa.array(("".join(codec(tokenizer).decode(p)) for p in packed), pa.string())]

    return add_columns(df, {text: "string"}, convert)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; return the token count and a digest of the ids and of the text.

    Digests let two tokenizer versions, or two runs, be compared without keeping the ids.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer).drop("text")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
