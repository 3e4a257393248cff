"""Language identification of code-switched text with a linear-chain random field.

Every word gets scores from its whole form, affixes and character trigrams;
learned transitions say how readily the language changes between neighbouring
words. Forward-backward turns both into a distribution over languages for each
word, and a document's language is the one with most letters' worth of it.

Training maximises the conditional likelihood on passages of labelled documents,
spliced so that the language changes inside most sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.frames import MAX_REMEMBERED_WORDS, ROWS_PER_SLICE, bucket_of_id, documents

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
FEATURE_BUCKETS = 1 << 16

# Long texts are cut into runs of this many words, each read with this much
# context on either side; the influence of a word fades much sooner.
RUN_WORDS = 112
CONTEXT_WORDS = 16


def word_features(word: str) -> list[int]:
    """Hashed lexicon, affix and trigram features of a lower-case word."""
    padded = f"<{word}>"
    parts = ["=" + word]
    parts += ["^" + word[:n] for n in (1, 2, 3)] + ["$" + word[-n:] for n in (1, 2, 3)]
    parts += [padded[i : i + 3] for i in range(len(padded) - 2)]
    return [zlib.crc32(p.encode()) % FEATURE_BUCKETS for p in parts]


def forward_backward(scores: np.ndarray, switches: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Label marginals of many sequences at once.

    ``scores`` has shape (sequences, words, labels), ``switches`` (labels,
    labels), and ``valid`` marks real words; padding carries no information.
    """
    step = np.exp(switches - switches.max())
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.ones_like(local)
    message = local[:, 0]
    forward[:, 0] = message = message / message.sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        message = (message @ step) * local[:, t]
        forward[:, t] = message = message / message.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        message = (backward[:, t + 1] * local[:, t + 1]) @ step.T
        message /= message.sum(axis=1, keepdims=True)
        backward[:, t] = np.where(valid[:, t + 1, None], message, 1.0)
    marginals = forward * backward
    return marginals / marginals.sum(axis=2, keepdims=True)


class LanguageField:
    """A trained random field: labels, feature weights and transition weights."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((FEATURE_BUCKETS, len(labels)), np.float32)
        self.switches = np.zeros((len(labels), len(labels)), np.float32)

    def train(self, passages: list[tuple[str, int]], steps: int, seed: int, batch: int = 64, words: int = 96) -> None:
        """Climb the conditional likelihood by adaptive gradient steps on spliced passages."""
        draw = np.random.default_rng(seed)
        texts = [([word_features(w) for w in WORD.findall(t.lower())], label) for t, label in passages]
        texts = [(features, label) for features, label in texts if features]
        if not texts or len(self.labels) < 2:
            return
        by_label = [[f for f, label in texts if label == k] for k in range(len(self.labels))]
        filled = [k for k, found in enumerate(by_label) if found]
        squares = np.full_like(self.weights, 1e-3)
        switch_squares = np.full_like(self.switches, 1e-3)
        rows = np.arange(batch)[:, None]
        for _ in range(steps):
            truth = np.zeros((batch, words), np.int64)
            places, features = [], []
            for b in range(batch):
                t = 0
                while t < words:
                    label = int(draw.choice(filled))
                    source = by_label[label][int(draw.integers(len(by_label[label])))]
                    start = int(draw.integers(len(source)))
                    for found in source[start : start + min(words - t, int(draw.integers(5, 60)))]:
                        truth[b, t] = label
                        features += found
                        places += [b * words + t] * len(found)
                        t += 1
            feature, place = np.array(features), np.array(places)
            scores = np.zeros((batch * words, len(self.labels)), np.float32)
            np.add.at(scores, place, self.weights[feature])
            scores = scores.reshape(batch, words, -1)
            found = forward_backward(scores, self.switches, np.ones((batch, words), bool))
            error = -found
            error[rows, np.arange(words)[None, :], truth] += 1
            slope = np.zeros_like(self.weights)
            np.add.at(slope, feature, error.reshape(batch * words, -1)[place])
            squares += slope**2
            self.weights += 0.3 * slope / np.sqrt(squares)
            pairs = np.zeros_like(self.switches)
            np.add.at(pairs, (truth[:, :-1], truth[:, 1:]), 1)
            pairs -= np.einsum("bti,btj->ij", found[:, :-1], found[:, 1:])
            switch_squares += pairs**2
            self.switches += 0.3 * pairs / np.sqrt(switch_squares)


class WordScores(dict):
    """Row of each word in a table of label scores, filled when a word first appears."""

    def __init__(self, field: LanguageField):
        self.field = field
        self.table = np.zeros((1 << 12, len(field.labels)), np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.field.weights[word_features(word)].sum(axis=0)
        return row


def identify(texts: list[str | None], field: LanguageField, known: WordScores) -> tuple[list[str], list[float]]:
    """Language and confidence (its share of the letters) of each text."""
    if len(known) > MAX_REMEMBERED_WORDS:
        known.clear()
    words = [WORD.findall(text.lower()) if text else [] for text in texts]
    counts = np.array([len(w) for w in words])
    total = int(counts.sum())
    if not total or not field.labels:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    rows = np.fromiter((known[w] for found in words for w in found), np.int32, total)
    letters = np.fromiter((len(w) for found in words for w in found), np.float32, total)
    starts = np.cumsum(counts) - counts

    # Cut every text into runs with context; positions outside the text are padding.
    runs = -(-counts // RUN_WORDS)
    text_of_run = np.repeat(np.arange(len(texts)), runs)
    run_in_text = np.arange(len(text_of_run)) - np.repeat(np.cumsum(runs) - runs, runs)
    places = np.arange(-CONTEXT_WORDS, RUN_WORDS + CONTEXT_WORDS)[None, :] + run_in_text[:, None] * RUN_WORDS
    valid = (places >= 0) & (places < counts[text_of_run][:, None])
    at = np.where(valid, places + starts[text_of_run][:, None], 0)
    mass = np.zeros((len(texts), len(field.labels)))
    own = slice(CONTEXT_WORDS, CONTEXT_WORDS + RUN_WORDS)
    for start in range(0, len(at), 2048):
        part = slice(start, start + 2048)
        scores = known.table[rows[at[part]]] * valid[part][:, :, None]
        marginals = forward_backward(scores, field.switches, valid[part])[:, own]
        weight = letters[at[part]][:, own] * valid[part][:, own]
        np.add.at(mass, text_of_run[part], np.einsum("rtk,rt->rk", marginals, weight))
    best = mass.argmax(axis=1)
    share = mass[np.arange(len(texts)), best] / np.maximum(mass.sum(axis=1), 1e-9)
    return (
        [field.labels[k] if n else UNKNOWN for k, n in zip(best, counts)],
        [float(min(s, 1.0)) if n else 0.0 for s, n in zip(share, counts)],
    )


def train_language_field(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_passages_per_language: int = 1500,
    max_passage_chars: int = 2000,
    steps: int = 60,
    seed: int = 7,
) -> LanguageField:
    """Fit the field on a bounded sample of lines of labelled documents.

    Of each language at most ``max_passages_per_language`` different lines are
    used, those with the smallest hash, and of each the first
    ``max_passage_chars`` characters. Rows without text or label are ignored;
    without any label the field knows no language.
    """
    lines = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.explode(F.split(F.col(text_col), "\n")).alias("line")
    )
    line = F.substring("line", 1, max_passage_chars)
    hashed = lines.where(F.col("line").rlike(r"\p{L}{2}")).select("lang", line.alias("line"), F.xxhash64(line).alias("key"))
    # Hashes are evenly spread: the lowest part of their range, sized by the number
    # of different lines, holds about twice the lines needed and few rows move.
    wanted = 2.0 * max_passages_per_language + 100
    parts = hashed.groupBy("lang").agg((wanted / F.approx_count_distinct("key")).alias("part"))
    passages = (
        hashed.join(F.broadcast(parts), "lang")
        .where(F.col("key") / F.lit(2.0**64) + 0.5 <= F.col("part"))
        .groupBy("lang", "key")
        .agg(F.min("line").alias("line"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
        .where(F.col("place") <= max_passages_per_language)
        .orderBy("key", "lang")
        .collect()
    )
    labels = sorted({p["lang"] for p in passages})
    field = LanguageField(labels)
    field.train([(p["line"], labels.index(p["lang"])) for p in passages], steps, seed)
    return field


def identify_languages(docs: DataFrame, field: LanguageField, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), predicted from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows
    and null ids are scored like any other row; columns of the same names are
    replaced. The model is of fixed size and reaches the executors as a broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordScores(shared.value)
        for texts in batches:
            languages, scores = [], []
            for start in range(0, len(texts), ROWS_PER_SLICE):
                found = identify(list(texts.iloc[start : start + ROWS_PER_SLICE]), shared.value, known)
                languages += found[0]
                scores += found[1]
            yield pd.DataFrame({"lang_pred": languages, "score": scores})

    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    predicted = docs.select(*own, predict(F.col(text_col)).alias("predicted_language"))
    return predicted.select(*own, "predicted_language.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds of ids."""
    docs = documents(spark, tables_dir)
    held_out = bucket_of_id(F.col("doc_id")) == 2
    field = train_language_field(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), field).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
