"""Ranked lexical search of many items at once, with sums that items share.

An item's score is a sum over its terms, so items with terms in common repeat part
of each other's work. Before the search, terms that stand together in several items
are mined and joined pairwise into shared sums, level by level, which gives a graph
where every sum adds two smaller ones and every item adds a few of them. For each
group of documents all shared sums are computed once and then combined along the
graph.

The corpus is read twice: once for its size and the number of documents that hold
each term of the items, once for the scores. Every task keeps the best documents of
each item, and a window ranks what the tasks send. Items are searched in blocks of a
bounded number of terms, so that what tasks hold does not grow with their number.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.frames import documents

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
CELLS_AT_ONCE = 2_000_000


def terms_of(text: str | None) -> list[str]:
    """All terms of a text in order; only A to Z are lower-cased."""
    if not text:
        return []
    return TERM.findall(text.lower() if text.isascii() else text.translate(LOWER))


def share_sums(items: list[list[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Mine the sums that items share.

    ``items`` list term numbers below ``terms``, repeats included. Returns pairs
    to add, where pair i makes the sum numbered ``terms + i`` from two lower
    numbers, and for each item the numbers whose sum is its score. Common terms
    come first in every item, so that shared sets stand side by side; then
    neighbours that occur in several items are joined until none are left.
    """
    frequency = Counter(term for item in items for term in set(item))
    rows = [sorted(item, key=lambda term: (-frequency[term], term)) for item in items]
    pairs: dict[tuple[int, int], int] = {}
    while True:
        uses = Counter(pair for row in rows for pair in set(zip(row, row[1:])))
        joined = 0
        for i, row in enumerate(rows):
            made, at = [], 0
            while at < len(row):
                pair, rival = tuple(row[at : at + 2]), tuple(row[at + 1 : at + 3])
                if uses[pair] > 1 and uses[pair] >= uses[rival]:
                    made.append(pairs.setdefault(pair, terms + len(pairs)))
                    joined += 1
                    at += 2
                else:
                    made.append(row[at])
                    at += 1
            rows[i] = made
        if not joined:
            return list(pairs), rows


def count_documents(docs: DataFrame, numbers: dict[str, int], text_col: str) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each numbered term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding, filled, length = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                terms = terms_of(text.as_py())
                filled += bool(terms)
                length += len(terms)
                holding.update(known.keys() & set(terms))
        found = [(-2, filled), (-1, length), *((known[term], n) for term, n in holding.items())]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)], ["term", "n"])

    counts = docs.select(text_col).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    total = {row["term"]: row["n"] for row in counts.collect()}
    return total.get(-2, 0), total.get(-1, 0), np.array([total.get(i, 0) for i in range(len(numbers))], np.int64)


def _best_of_block(
    docs: DataFrame, items: list[list[str]], numbered_from: int, top: int, id_col: str, text_col: str
) -> DataFrame:
    """The best documents of each item as found by each task: ``item``, ``id``, ``score``."""
    numbers = {term: i for i, term in enumerate(sorted({term for item in items for term in item}))}
    filled, length, holding = count_documents(docs, numbers, text_col)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    pairs, sums = share_sums([[numbers[term] for term in item] for item in items], len(numbers))
    shared = docs.sparkSession.sparkContext.broadcast((numbers, weights, pairs, sums))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weights, pairs, sums = shared.value
        rows_at_once = max(1, CELLS_AT_ONCE // max(1, len(numbers) + len(pairs) + len(sums)))
        best: list[list[tuple]] = [[] for _ in sums]
        least = np.ones(len(sums), np.int64)  # scores below it can't be among the best
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                parts = np.zeros((len(numbers) + len(pairs), part.num_rows), np.int64)
                for row, text in enumerate(part.column(1)):
                    terms = terms_of(text.as_py())
                    found = Counter([numbers[term] for term in terms if term in numbers])
                    if found:
                        held = np.fromiter(found, np.int64, len(found))
                        times = np.fromiter(found.values(), np.int64, len(found))
                        size = 75 + 25 * len(terms) * filled // length
                        parts[held, row] = weights[held] * (1_000_000_000 * times // (1000 * times + 12 * size))
                for number, (a, b) in enumerate(pairs, len(numbers)):
                    np.add(parts[a], parts[b], out=parts[number])
                scores = np.stack([parts[numbers_of].sum(axis=0) for numbers_of in sums])
                touched = set()
                for item, row in zip(*(places.tolist() for places in np.nonzero(scores >= least[:, None]))):
                    doc_id = part.column(0)[row].as_py()
                    best[item].append((-int(scores[item, row]), doc_id is None, doc_id if doc_id is not None else 0))
                    touched.add(item)
                for item in touched:
                    best[item] = heapq.nsmallest(top, best[item])
                    if len(best[item]) == top:
                        least[item] = -best[item][-1][0]
        found = [(item, None if no_id else doc_id, -score) for item, rows in enumerate(best) for score, no_id, doc_id in rows]
        if found:
            item, ids, score = zip(*found)
            yield pa.record_batch(
                [pa.array(item, pa.int64()), pa.array(ids, batch.schema.field(0).type), pa.array(score, pa.int64())],
                ["item", "id", "score"],
            )

    chosen = docs.select(F.col(id_col).alias("id"), text_col)
    made = chosen.select(F.lit(0).cast("bigint").alias("item"), "id", F.lit(0).cast("bigint").alias("score")).schema
    return chosen.mapInArrow(search, made).withColumn("item", F.col("item") + numbered_from)


def _blocks(items: Iterator, most_terms: int) -> Iterator[list[tuple]]:
    """Items in blocks of at most ``most_terms`` terms, or one longer item."""
    block, size = [], 0
    for item in items:
        terms = terms_of(item["text"])
        if block and size + len(terms) > most_terms:
            yield block
            block, size = [], 0
        block.append((item["id"], terms))
        size += len(terms)
    if block:
        yield block


def search_items(
    docs: DataFrame,
    items: DataFrame,
    top: int = 20,
    most_terms: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents of every item: the item's id, ``rank``, the document's id and ``score``.

    Scores are whole numbers above 0, equal ones ranked by ascending document id
    (null last). A term weighs more the fewer documents hold it, its repeats in a
    document count less and less, and long documents need more of them. Texts
    that are null or without a term match nothing and don't count as documents.
    Repeated documents are ranked one by one. Items with equal id and text count
    once; an id with several texts is searched for each. Other columns are not read.
    """
    spark = docs.sparkSession
    listed = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).distinct().orderBy("id", "text")
    found, ids = [], []
    for block in _blocks(listed.toLocalIterator(), most_terms):
        found.append(_best_of_block(docs, [terms for _, terms in block], len(ids), top, id_col, text_col))
        ids += [item_id for item_id, _ in block]
    if not found:
        found = [_best_of_block(docs.limit(0), [], 0, top, id_col, text_col)]
    names = listed.select(F.lit(0).cast("bigint").alias("item"), F.col("id").alias("item_id")).schema
    numbered = spark.createDataFrame(list(enumerate(ids)), names)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered, "item").select(
        F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score"
    )


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents of every benchmark item."""
    return search_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
