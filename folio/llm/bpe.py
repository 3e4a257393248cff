"""Byte-pair encoding by backtracking over longest token matches.

An Aho-Corasick automaton finds the longest vocabulary tokens inside a word, one
after another. The encoder takes the longest match at each position, keeps it only if it
may stand beside the token before it, and otherwise falls back to the next
shorter match. Two tokens may stand together if no merge would have crossed
their border, which a table remembers per pair. A sequence whose neighbours are
all compatible is exactly what applying the merges one by one would give, in
time linear in the word's length. Decoding slices a single string that holds
all tokens, by a table of offsets.

Tokenizer files are those of the ``tokenizers`` library: BPE with a word-end
suffix over byte-level symbols, lower-cased, white space dropped.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import Remembered, documents, slices

WORD_END = "\ue000"  # a private-use character, one symbol in every key
SPACES = regex.compile(r"\p{White_Space}+")
CONTROL_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

# Encoded words hold two texts each, so a tokenizer remembers fewer than other operators.
REMEMBERED = 50_000
NO_MATCH = (-1, -1)


class Recent(Remembered):
    """Results by key, of which those asked for lately stay when others are forgotten.

    When the limit is reached, all results move to ``older``, in place of those there.
    They come back when they are asked for again.
    """

    def __init__(self, compute, limit: int, older: dict):
        super().__init__(compute, limit)
        self.older = older

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older.clear()
            self.older.update(self)
            self.clear()
        self[key] = value
        return value


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class BpeTokenizer:
    """Encodes texts to ids and decodes ids to text, from a tokenizer file's JSON."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.symbols = "".join(byte_symbols())

        def key(token: str) -> str:
            ends = bool(suffix) and token.endswith(suffix) and len(token) > len(suffix)
            return token[: -len(suffix)] + WORD_END if ends else token

        # Tokens in merge order, so that a smaller number means an earlier merge.
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        merged = [left + right for left, right in merges]
        made = set(merged)
        order = [t for t in vocab if t not in made] + merged
        number = {token: i for i, token in enumerate(order)}
        self.ids = [vocab[t] for t in order]
        self.lengths = [len(key(t)) for t in order]
        first = len(order) - len(merged)
        self.left = list(range(first)) + [number[left] for left, _ in merges]
        self.right = list(range(first)) + [number[right] for _, right in merges]
        self.merge = {(number[a], number[b]): first + i for i, (a, b) in enumerate(merges)}
        # Every symbol is matched, with -1 if it is no token, so that no match skips one.
        self.automaton = ahocorasick.Automaton()
        keys = {key(token): i for i, token in enumerate(order)}
        for text, i in (dict.fromkeys(self.symbols, -1) | keys).items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        # The next shorter token that a token starts with, or -1.
        self.shorter = [next((keys[k[:n]] for n in range(len(k) - 1, 0, -1) if k[:n] in keys), -1) for k in map(key, order)]
        self.compatible = Recent(self._longest_compatible, REMEMBERED // 2, {})

        # The offset table: token i is tokens[offsets[i]:offsets[i + 1]].
        special = {t["id"]: t["content"] for t in spec["added_tokens"]}
        by_id = {i: t for t, i in vocab.items()} | special
        surfaces = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        self.tokens = "".join(surfaces)
        self.offsets = [0, *accumulate(map(len, surfaces))]

        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {content: i for i, content in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Pieces are chunks too, so both are remembered together: first the latest, then older ones.
        self.pieces = {}
        self.chunks = Recent(self._encode_chunk, REMEMBERED, self.pieces)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether two adjacent tokens stay apart when all merges are applied in order.

        Undoes the later of the two tokens' merges step by step; the pair is
        unstable if some state on the way had an earlier merge across the border.
        """
        a, b = pair
        limit = len(self.ids)
        while True:
            if self.merge.get((a, b), limit) < limit:
                return False
            if a > b:
                limit, inner = a, self.right[a]
                if inner == a:
                    return True
                a = inner
            else:
                limit, inner = b + 1, self.left[b]
                if inner == b:
                    limit, inner = a, self.right[a]
                    if inner == a:
                        return True
                    a = inner
                else:
                    b = inner

    def _longest_compatible(self, pair: tuple[int, int]) -> int:
        """The longest token that the second token starts with and that may follow the first, or -1."""
        last, token = pair
        while token >= 0 and not self._compatible((last, token)):
            token = self.shorter[token]
        return token

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word given as byte symbols followed by the word end."""
        size = len(word)
        # A byte symbol before the word end belongs with it, so no token may stop there.
        dead = {size - 1}
        lengths, shorter, compatible, longest = self.lengths, self.shorter, self.compatible, self.automaton.iter_long
        at, found, last, given_up = 0, [], -1, -1
        matches = longest(word)
        while at < size:
            token = first = next(matches, NO_MATCH)[1] if given_up < 0 else shorter[given_up]
            while token >= 0:
                if last >= 0:
                    token = compatible[last, token]
                end = at + lengths[token]
                if token < 0 or end not in dead:
                    break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                if token != first or given_up >= 0:
                    matches = longest(word, end)
                at, last, given_up = end, token, -1
            else:
                dead.add(at)
                given_up = found.pop()
                at -= lengths[given_up]
                last = found[-1] if found else -1
        ids = self.ids
        return [ids[t] for t in found]

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by a space, as for a vocabulary that names no decoder."""
        tokens, offsets = self.tokens, self.offsets
        return " ".join([tokens[offsets[i] : offsets[i + 1]] for i in ids])

    def _encode_chunk(self, chunk: str) -> tuple[str, str]:
        """Ids (as text) and decoded text of a lower-case run without white space.

        A chunk has one or more pieces: runs of letters, digits or runs of marks.
        """
        pieces = [chunk] if chunk.isalpha() else self.split.findall(chunk)
        if len(pieces) == 1:
            ids = self.encode_word(charmap_decode(pieces[0].encode(), "strict", self.symbols)[0] + WORD_END)
            return " ".join(map(str, ids)), self.decode(ids)
        parts = [self.chunks[piece] for piece in pieces]
        return " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts])

    def round_trip(self, text: str) -> tuple[str, str]:
        """A text's ids in decimal joined by one space, and the text decoded from them."""
        parts = []
        for i, segment in enumerate(self.special_pattern.split(text) if "<|" in text else [text]):
            if i % 2:
                token = self.special[segment]
                parts.append((str(token), self.decode([token])))
                continue
            if not segment.isascii():
                segment = unicodedata.normalize("NFC", segment).replace("Σ", "σ")  # no final sigma
            segment = segment.lower()
            separated = any(c in segment for c in CONTROL_SEPARATORS)
            parts += map(self.chunks.__getitem__, filter(None, SPACES.split(segment)) if separated else segment.split())
        return " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts])


def read_specification(path: str | None = None) -> str:
    """Text of a tokenizer file; by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and decode it again.

    Returns the id, ``token_ids`` (decimal ids joined by one space) and
    ``decoded`` (their tokens joined by one space). A null or blank text has no
    tokens and gives two empty strings. Rows are independent, so repeated rows
    and ids give repeated results; other columns are not read or returned. The
    vocabulary file has a fixed size and reaches the executors as a broadcast.
    """
    specification = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer_path))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = BpeTokenizer(specification.value)
        for frame in slices(frames):
            coded = [tokenizer.round_trip(text or "") for text in frame["text"]]
            yield pd.DataFrame(
                {"id": frame["id"], "token_ids": [c[0] for c in coded], "decoded": [c[1] for c in coded]}
            )
        # The process outlives the task, and its next task may need the memory.
        del tokenizer
        gc.collect()

    chosen = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    # Ids travel as text: pandas would turn whole numbers with nulls into fractions.
    coded = chosen.mapInPandas(encode, "id string, token_ids string, decoded string")
    return coded.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "token_ids", "decoded")


def token_count(token_ids: Column) -> Column:
    """Number of ids in a text of ids joined by one space."""
    spaces = F.length(token_ids) - F.length(F.replace(token_ids, F.lit(" "), F.lit("")))
    return F.when(token_ids == "", F.lit(0)).otherwise(spaces + 1).cast("bigint")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    coded = encode_and_decode(documents(spark, tables_dir))
    return coded.select(
        "doc_id",
        token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
