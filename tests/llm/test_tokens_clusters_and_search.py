"""Byte-level tokens, centroid clusters and lexical search against plain versions, on small made-up rows."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from folio.llm import byte_bpe, centroids, lexical_search

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = [
    "a", "b", "the", " ", "  ", "\n", "\t", " \n", "é", "漢字", "한", "'s", "'ll", "1", "23", "!", "...", "\x1c", "\x85",
    " ", "　", "<|endoftext|>", "🙂", "́", "ſ", "aaaa", "\r\n", "हिन्दी", "\x00",
]


@pytest.fixture(scope="module")
def reference_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_tokens_equal_the_tiktoken_library(spark, reference_tokenizer):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(2000)]
    texts += [None, "", "a" * 30_001, "ab" * 5001, " " * 3000, "word " * 30_000, "word", "word"]
    # Another column has the name that the operator gives to its result.
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    coded = {r["doc_id"]: r for r in byte_bpe.encode_and_decode(docs.repartition(3)).collect()}
    assert len(coded) == len(texts)
    for i, text in enumerate(texts):
        ids = np.frombuffer(bytes(coded[i]["token_ids"]), "<u4").tolist()
        assert ids == reference_tokenizer.encode_ordinary(text or "")
        assert bytes(coded[i]["decoded"]) == (text or "").encode()


def test_tokens_decode_without_their_text(spark, reference_tokenizer):
    ids = np.array(reference_tokenizer.encode_ordinary("Ein Tag, 漢字!"), "<u4")
    rows = [(1, ids.tobytes()), (None, ids[:2].tobytes()), (3, None), (4, b"")]
    found = byte_bpe.decode_tokens(spark.createDataFrame(rows, "doc_id int, token_ids binary")).collect()
    assert {(r["doc_id"], bytes(r["decoded"])) for r in found} == {
        (1, "Ein Tag, 漢字!".encode()), (None, reference_tokenizer.decode_bytes(ids[:2].tolist())), (3, b""), (4, b""),
    }


def test_threshold_search_finds_the_nearest_centroid():
    draw = np.random.default_rng(2)
    for count, dimensions, spread in [(1, 3, 5), (8, 64, 300), (40, 2, 6), (300, 5, 1000), (8, 4, 2)]:
        middles = draw.integers(-spread, spread, (count, dimensions))
        vectors = draw.integers(-spread, spread, (500, dimensions))
        distances = ((vectors[:, None] - middles[None]) ** 2).sum(axis=2)
        chosen, distance = centroids.nearest(vectors, middles)
        assert (chosen == distances.argmin(axis=1)).all()
        assert (distance == distances.min(axis=1)).all()


def plain_clusters(vectors, count, rounds):
    """Vectors by id and their cluster, distance and centroids, one step after the other."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:count]
    middles = [whole[i] for i in first]

    def assign():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles)) for i, v in whole.items()
        }

    for _ in range(rounds):
        chosen = assign()
        for c in range(len(middles)):
            own = [whole[i] for i in whole if chosen[i][1] == c]
            if own:
                middles[c] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), middles


def test_clusters_equal_a_plain_loop(spark):
    draw = random.Random(4)
    vectors = {i: [draw.gauss(i % 5, 1.0) for _ in range(4)] for i in range(150)}
    vectors |= {i: [1.0, 2.0, 3.0, 4.0] for i in range(150, 220)}
    unusable = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [1.0, math.inf, 1.0, 1.0]), (904, [math.nan] * 4)]
    rows = [(i, v, -1) for i, v in [*vectors.items(), *unusable]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster int").repartition(5)
    expected, middles = plain_clusters(vectors, 8, 10)
    found = {r["vec_id"]: r for r in centroids.cluster_vectors(table, dimensions=4).collect()}
    assert found.keys() == vectors.keys()
    for i, (distance, cluster) in expected.items():
        row = found[i]
        assert (row["cluster"], row["distance"], row["centroid"]) == (cluster, distance, middles[cluster])
        assert row["cluster_inertia"] == sum(d for d, c in expected.values() if c == cluster)
        assert row["inertia"] == sum(d for d, _ in expected.values())


def test_few_vectors_and_none_are_clustered(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema), dimensions=2).collect() == []
    few = spark.createDataFrame([(None, [1.0, 1e30]), (2, [0.5, 0.5]), (2, [0.5, 0.5])], schema)
    found = centroids.cluster_vectors(few, dimensions=2).collect()
    assert sorted(r["distance"] for r in found) == [0, 0, 0]


def plain_search(docs, items, top):
    """Every item's best documents by scoring each document on its own."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = {i: Counter(term.findall((text or "").translate(lower))) for i, text in docs.items()}
    terms = {i: held for i, held in terms.items() if held}
    total = sum(held.total() for held in terms.values())
    found = []
    for item, text in items.items():
        scores = {}
        for doc, held in terms.items():
            size, scores[doc] = 75 + 25 * held.total() * len(terms) // total, 0
            for word in term.findall((text or "").translate(lower)):
                n = sum(word in other for other in terms.values())
                weight = math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * n + 1)))
                scores[doc] += weight * (10**9 * held[word] // (1000 * held[word] + 12 * size))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:top]
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("most_terms", [50_000, 30])
def test_search_equals_plain_scoring(spark, most_terms):
    draw = random.Random(7)
    words = ["Ab", "ab", "cd", "É", "é", "x1", "over_all", "the", "of", "zz", "q" * 50]
    docs = {i: " ".join(draw.choices(words, k=draw.randint(0, 60))) for i in range(120)}
    docs |= {200: None, 201: "", 202: "?!", 203: "the " * 20_000, **{i: "cd the of" for i in range(300, 330)}}
    items = {i: ", ".join(draw.choices(words, k=draw.randint(1, 12))) for i in range(15)} | {50: None, 51: "", 52: "unheard"}
    corpus = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id bigint, text string, score int").repartition(4)
    wanted = spark.createDataFrame([*items.items(), *items.items()], "item_id bigint, text string")
    found = lexical_search.search_items(corpus, wanted, most_terms=most_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items, 20))


def test_shared_sums_add_up():
    draw = random.Random(9)
    items = [draw.choices(range(12), k=draw.randint(0, 20)) for _ in range(40)]
    pairs, rows = lexical_search.share_sums(items, 12)
    values = [3**i for i in range(12)]
    for a, b in pairs:
        values.append(values[a] + values[b])
    assert [sum(values[n] for n in row) for row in rows] == [sum(values[n] for n in item) for item in items]
    assert pairs and sum(map(len, rows)) + len(pairs) < sum(map(len, items))


def test_search_of_nothing_finds_nothing(spark):
    docs = spark.createDataFrame([(None, "some text"), (2, "some text")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert lexical_search.search_items(docs, none).collect() == []
    items = spark.createDataFrame([(1, "text")], "item_id bigint, text string")
    assert lexical_search.search_items(docs.limit(0), items).collect() == []
    assert {(r["rank"], r["doc_id"]) for r in lexical_search.search_items(docs, items).collect()} == {(1, 2), (2, None)}
