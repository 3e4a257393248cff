"""Byte-level BPE encoding and decoding with DuckDB queries inside each partition.

Every task opens an in-memory DuckDB with two tables: the vocabulary, and the
merges, that is every pair of tokens whose joined bytes are a token too. New
words enter as rows of word, place and token, one row per byte. A recursive query
joins neighbouring rows with the merges, contracts each word's leftmost pair of
the lowest rank, and repeats until no pair of any word can merge. Where the lowest
pair occurs several times in a word, one step contracts all of them from left to
right: in a vocabulary whose tokens encode to themselves, as those made by BPE
training do, a contraction never makes a pair of lower rank. Decoding joins token
rows with the vocabulary and aggregates their bytes in order.

Token ids are packed as little-endian unsigned 32-bit integers, the usual form of
token files for training.
"""

from __future__ import annotations

import base64
import gc
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import documents

# How a text falls into words before any merge; white space is what Unicode calls so.
SPACE, OTHER = r"\p{White_Space}", r"\P{White_Space}"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?!{OTHER})|{SPACE}+"
)
# No word goes on across a space that something else follows.
BREAK = regex.compile(rf" (?={OTHER})")
SPACE_THEN_SPACE = regex.compile(rf" (?:{SPACE}|$)")

# How much one query or one step works on, which bounds a task's memory.
CHARACTERS_AT_ONCE = 4_000_000
BYTES_AT_ONCE = 1_000_000
TOKENS_AT_ONCE = 1_000_000
MAX_REMEMBERED_WORDS = 600_000

MERGE_WORDS = """
WITH RECURSIVE state(spot, token, done) AS (
    SELECT word::BIGINT << 32 | place, token, false FROM start_rows
    UNION ALL (
        WITH neighbours AS (
            SELECT spot, spot >> 32 AS word, token,
                lead(token) OVER places AS follower,
                lead(spot) OVER places >> 32 AS follower_word,
                row_number() OVER places AS n
            FROM state WHERE NOT done
            WINDOW places AS (ORDER BY spot)
        ), ranked AS MATERIALIZED (
            SELECT spot, word, neighbours.token, n, merged
            FROM neighbours LEFT JOIN merges
            ON pair = CASE WHEN word = follower_word THEN token::BIGINT << 32 | follower END
        ), lowest AS MATERIALIZED (
            SELECT word, min(merged) AS rank FROM ranked GROUP BY word
        ), found AS (
            SELECT n, rank, n - row_number() OVER (ORDER BY n) AS run
            FROM ranked JOIN lowest USING (word) WHERE merged = rank
        ), contracted AS MATERIALIZED (
            SELECT n, rank FROM found
            QUALIFY row_number() OVER (PARTITION BY run ORDER BY n) % 2 = 1
        ), changed AS (
            SELECT n, rank AS token FROM contracted
            UNION ALL SELECT n + 1, -1 FROM contracted
        )
        SELECT spot, coalesce(changed.token, ranked.token), rank IS NULL
        FROM ranked JOIN lowest USING (word) LEFT JOIN changed USING (n)
        WHERE changed.token IS DISTINCT FROM -1
    )
)
SELECT (spot >> 32)::INTEGER AS word, token FROM state WHERE done ORDER BY spot
"""

JOIN_TOKENS = """
SELECT text_number, string_agg(symbols, '' ORDER BY place) AS symbols
FROM token_rows JOIN vocabulary USING (token)
GROUP BY text_number ORDER BY text_number
"""


class ByteTokenizer:
    """Encodes words and decodes ids with queries over a vocabulary's ranks."""

    def __init__(self, ranks_text: str):
        rows = (line.split() for line in ranks_text.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        merges = [
            (ranks[token[:n]] << 32 | ranks[token[n:]], rank)
            for token, rank in ranks.items()
            for n in range(1, len(token))
            if token[:n] in ranks and token[n:] in ranks
        ]
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.whole = {token: np.uint32(rank).tobytes() for token, rank in ranks.items()}
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": "", "memory_limit": "1GB"})
        # Bytes are kept as text of the characters U+0000 to U+00FF, which aggregates in order.
        vocabulary = pa.table({"token": [*ranks.values()], "symbols": [token.decode("latin-1") for token in ranks]})
        self._store("vocabulary", vocabulary)
        self._store("merges", pa.table({"pair": [m[0] for m in merges], "merged": pa.array([m[1] for m in merges], pa.int32())}))

    def _store(self, name: str, table: pa.Table) -> None:
        self.database.register("given", table)
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _query(self, sql: str, name: str, rows: pa.Table) -> dict[str, np.ndarray]:
        self.database.register(name, rows)
        found = self.database.execute(sql).fetchnumpy()
        self.database.unregister(name)
        return found

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word, all of them merged by one query."""
        sizes = np.array([len(word) for word in words])
        starts = np.cumsum(sizes) - sizes
        rows = pa.table(
            {
                "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
                "place": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
                "token": self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)],
            }
        )
        found = self._query(MERGE_WORDS, "start_rows", rows)
        ids = np.asarray(found["token"]).astype("<u4").tobytes()
        ends = 4 * np.searchsorted(np.asarray(found["word"]), np.arange(len(words)), side="right")
        return [ids[start:end] for start, end in zip([0, *ends[:-1]], ends)]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of different words; a word that is a token needs no merging."""
        found, waiting, size = {}, {}, 0

        def flush() -> None:
            found.update(zip(waiting, self._merge(list(waiting.values()))))
            waiting.clear()

        for word in words:
            data = word.encode()
            if data in self.whole:
                found[word] = self.whole[data]
                continue
            if waiting and size + len(data) > BYTES_AT_ONCE:
                flush()
                size = 0
            waiting[word] = data
            size += len(data)
        if waiting:
            flush()
        return found

    def round_trip(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Packed ids of whole texts, and the bytes decoded from them.

        Every different word is encoded and decoded once and then remembered. If
        too many are, the older half is forgotten.
        """
        known = self.words
        if len(known) > MAX_REMEMBERED_WORDS:
            known = self.words = dict(islice(known.items(), len(known) // 2, None))
        cut = [_chunks(text) for text in texts]
        unknown = set().union(*cut).difference(known)
        # Most chunks are a single word of letters.
        several = {chunk: WORDS.findall(chunk) for chunk in unknown if not chunk[1:].isalpha() or chunk[0] != " "}
        new = list(unknown.difference(several).union(*several.values()).difference(known))
        ids = self.encode_words(new)
        packed = [ids[word] for word in new]
        for part in _portions(packed, 4 * TOKENS_AT_ONCE):
            known.update(zip(new[part], zip(packed[part], self.decode(packed[part]))))
        joined = {}
        for chunk, words in several.items():
            coded = [known[word] for word in words]
            joined[chunk] = b"".join([c[0] for c in coded]), b"".join([c[1] for c in coded])
        found = []
        for chunks in cut:
            coded = [known.get(chunk) or joined[chunk] for chunk in chunks]
            found.append((b"".join([c[0] for c in coded]), b"".join([c[1] for c in coded])))
        return found

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that packed ids stand for; ids outside the vocabulary stand for none."""
        sizes = np.array([len(ids) // 4 for ids in packed])
        rows = pa.table(
            {
                "text_number": np.repeat(np.arange(len(packed), dtype=np.int32), sizes),
                "place": np.arange(sizes.sum()),
                "token": np.frombuffer(b"".join(packed), "<u4").astype(np.int64),
            }
        )
        found = self._query(JOIN_TOKENS, "token_rows", rows)
        decoded = [b""] * len(packed)
        for number, symbols in zip(found["text_number"], found["symbols"]):
            decoded[number] = symbols.encode("latin-1")
        return decoded


def _chunks(text: str) -> list[str]:
    """A text cut before every space that starts a word; the parts joined give the text."""
    first, *others = BREAK.split(text) if SPACE_THEN_SPACE.search(text) else text.split(" ")
    return [first, *[" " + part for part in others]]


@lru_cache(maxsize=1)
def load_tokenizer(ranks_text: str) -> ByteTokenizer:
    """The tokenizer of a rank file's text, built once per worker process.

    Its tables live as long as the process, so the garbage collector need not
    visit them again.
    """
    tokenizer = ByteTokenizer(ranks_text)
    gc.freeze()
    return tokenizer


def read_ranks(path: str | None = None) -> str:
    """Text of a rank file; by default byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def _portions(values: list, most: int) -> Iterator[slice]:
    """Slices of consecutive values with at most ``most`` characters or bytes, or one longer value."""
    start, size = 0, 0
    for i, value in enumerate(values):
        if i > start and size + len(value) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(value)
    if start < len(values):
        yield slice(start, len(values))


def encode_and_decode(
    docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id, ``token_ids`` (packed 32-bit integers) and ``decoded`` (the
    bytes that they stand for). A null or empty text has no tokens. Special tokens
    are not recognised; their strings are ordinary text. Rows are independent, so
    repeated rows and ids give repeated results; other columns are not read or
    returned. The rank file has a fixed size and reaches the executors as a
    broadcast.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in _portions(texts, CHARACTERS_AT_ONCE):
                token_ids, decoded = zip(*tokenizer.round_trip(texts[part]))
                columns = [batch.column(0)[part], pa.array(token_ids, pa.binary()), pa.array(decoded, pa.binary())]
                yield pa.record_batch(columns, ["id", "token_ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    made = texts.select("id", F.lit(b"").alias("token_ids"), F.lit(b"").alias("decoded")).schema
    return texts.mapInArrow(code, made).withColumnRenamed("id", id_col)


def decode_tokens(
    tokens: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", tokens_col: str = "token_ids"
) -> DataFrame:
    """The bytes that packed token ids stand for: the id and ``decoded`` (binary).

    Null or empty ids give no bytes. Decoded bytes need not be valid UTF-8 where
    the ids were cut inside a character.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks.value)
        for batch in batches:
            packed = batch.column(1).to_pylist()
            for part in _portions(packed, 4 * TOKENS_AT_ONCE):
                yield pa.record_batch(
                    [batch.column(0)[part], pa.array(tokenizer.decode(packed[part]), pa.binary())], ["id", "decoded"]
                )

    packed = tokens.select(F.col(id_col).alias("id"), F.coalesce(tokens_col, F.lit(b"")).alias("packed"))
    made = packed.select("id", F.lit(b"").alias("decoded")).schema
    return packed.mapInArrow(decode, made).withColumnRenamed("id", id_col)


def round_trip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    return encode_and_decode(documents(spark, tables_dir)).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
