"""BPE encoding and decoding by dynamic programming over prefixes.

Byte-pair encoding applies its merges in rank order.  The result has a property
that makes a left-to-right algorithm exact: the encoding of a prefix of a word
is the encoding of a shorter prefix plus *one* last token, and that last token
is unique.  For every prefix this module therefore stores just its last token:

1. An automaton over the vocabulary reports all tokens that are suffixes of the
   prefix, longest first.
2. A candidate is the last token if it is *compatible* with the last token of
   the prefix before it: merging the two side by side would leave both whole.
3. Following the stored tokens back from the end of the word gives its ids.

The vocabulary (a ``tokenizers`` JSON file of a word-end BPE) is read on Spark's
driver and broadcast; its size is that of the file.  Texts are encoded where they
lie, without a shuffle.  Each Python worker remembers the ids of recent words, and of
recent words with their punctuation, up to ``WORD_CACHE`` of each.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_CACHE = 400_000
WORD_END = "</w>"
#: str.split() also splits at these four control characters, which Unicode doesn't count as white space.
SEPARATORS = regex.compile("[\x1c-\x1f]")
NOT_SPACE = regex.compile(
    "[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)
#: The rank of a merge that doesn't exist.
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Remembered(dict):
    """Ids by piece of text, computed when first asked for."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, piece: str) -> bytes:
        self[piece] = found = self.compute(piece)
        return found


class WordBpe:
    """Encoder and decoder of one vocabulary.

    Inside, a word is a string with one character per byte; the last byte has 256
    added, because a vocabulary with word ends tells it from the same byte elsewhere.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for text, token in [*vocab.items(), *self.special.items()]:
            self.names[token] = text
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ids = vocab[left], vocab[right]
            self.rank[ids] = rank
            self.made_of.setdefault(vocab[left + right], (*ids, rank))
        self.automaton = ahocorasick.Automaton()
        for text, token in vocab.items():
            ends = text.endswith(WORD_END) and text != WORD_END
            inner = [letters[c] for c in (text.removesuffix(WORD_END) if ends else text)]
            inner[-1] += 256 * ends
            if len(inner) == 1 or token in self.made_of:
                self.automaton.add_word("".join(map(chr, inner)), (token, len(inner)))
        self.automaton.make_automaton()
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[tuple[int, int], bool] = {}
        self.words = _Remembered(lambda word: np.array(self.encode_word(word), np.int32).tobytes())
        self.chunks = _Remembered(self._encode_chunk)
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
        self.between = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that lie at one edge of a token while it is built, each with the rank
        of the merge that ends it; smallest part first.  side: 0 the left edge, 1 the right."""
        if token not in self.edges[side]:
            parts, until, part = [], _NEVER, token
            while True:
                parts.append((part, until))
                if part not in self.made_of:
                    break
                until = self.made_of[part][2]
                part = self.made_of[part][side]
            self.edges[side][token] = parts[::-1]
        return self.edges[side][token]

    def compatible(self, before: int, after: int) -> bool:
        """Whether two neighbouring tokens both stay whole: at no time does a merge across
        their border come before the merges that end the parts beside the border."""
        left, right = self._edge(before, 1), self._edge(after, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            # Of equal merges the leftmost comes first.
            rank = self.rank.get((a, b), _NEVER)
            if rank < a_ends and rank <= b_ends and rank != _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, a piece that merges never cross."""
        inner = word.encode("utf-8", "surrogatepass").decode("latin-1")
        inner = inner[:-1] + chr(ord(inner[-1]) + 256)
        last: list = [None] * (len(inner) + 1)
        fits = self.fits
        for end, match in self.automaton.iter(inner):
            if last[end + 1] is None:
                token, length = match
                if length <= end:
                    pair = last[end + 1 - length][0], token
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) > WORD_CACHE:
                            fits.clear()
                        fit = fits[pair] = self.compatible(*pair)
                    if not fit:
                        continue
                last[end + 1] = match
        ids, at = [], len(inner)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a run of characters that aren't white space."""
        words = [chunk] if chunk.isalpha() else self.split.findall(chunk)
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        out = []
        for part in self.between.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            # Lower case letter by letter: a sigma has one form, wherever it stands.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for known in (self.chunks, self.words):
                if len(known) > WORD_CACHE:
                    known.clear()
            apart = NOT_SPACE.findall(part) if SEPARATORS.search(part) else part.split()
            out += map(self.chunks.__getitem__, apart)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts, separated by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file at ``path``, or the word-level one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(spark: SparkSession, vocabulary: str):
    """A function from a text column to a column of token ids (array of int).

    Null and empty texts give an empty array.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _loaded(shared.value)
        ids = [bpe.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))
        )

    return encode


def decoder(spark: SparkSession, vocabulary: str):
    """A function from a column of token ids to the decoded text.  Null ids give an empty text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _loaded(shared.value)
        rows = (i.values.to_numpy().tolist() if i.is_valid else [] for i in ids)
        return pa.array(map(bpe.decode, rows), pa.string())

    return decode


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs``; other columns are left out.

    Repeated rows are encoded each; a null or empty text has no tokens.
    """
    encode = encoder(docs.sparkSession, vocabulary or read_vocabulary())
    return docs.select("doc_id", encode(F.col("text")).alias("ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


def ids_text(ids: Column) -> Column:
    """Token ids in decimal, separated by spaces."""
    return F.array_join(ids.cast("array<string>"), " ")


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids, and returns digests of both.

    Two runs, or two versions of a vocabulary, can be compared by these without
    keeping the ids.
    """
    vocabulary = read_vocabulary()
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
    return encoded.withColumn("decoded", decoder(spark, vocabulary)(F.col("ids"))).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
