"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexical transducer turns words into symbols: insult (with a weight), threat,
target, negation and reported speech. Small machines over these symbols are
composed and run clause by clause. They tell whether an insult or a threat is
aimed at someone, denied, reported or none of these, which decides how much it
counts. A document's score combines its clauses, so one hostile clause is enough.

The insult weights are learned from labelled documents, over whole words and
word beginnings (which also catches unseen inflections), and so is how much each
kind of match counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.frames import Remembered, bucket_of_id, documents

TOKEN = regex.compile(r"[\p{L}\p{M}]+|[.!?;,\n]")
NOT_LETTERS = r"[^\p{L}\p{M}]+"
STEM_LENGTHS = (4, 5, 6)
FIRST_LETTERS = "^"

# Words of each grammatical role, in the four languages of the corpus.
TARGETS = frozenset("you your yourself he she they him her them du dich dir ihr euch tu te toi vous usted ustedes".split())
NEGATIONS = frozenset("not never no nobody nicht kein keine niemals pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says called wrote quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
# Verbs of violence: their stems, and the endings that each language gives them.
VIOLENCE = {
    "kill|hurt|destroy|beat|shoot|stab|murder|strangl": "|s|e|es|ed|ing|ting|bed|bing",
    "töt|erschieß|erstech|erwürg|vernicht|verprügl|ermord": "e|en|est|et|st|t|ete",
    "tuer|frapper|détruir|étrangler|égorger": "|e|ai|as|a|ons|ez|ont|ais|ait",
    "matar|golpear|destruir|disparar|estrangular": "|é|ás|á|emos|éis|án|te|lo|los|la|las",
}
VIOLENT = regex.compile("|".join(f"(?:{stems})(?:{endings})" for stems, endings in VIOLENCE.items()))
THREATS = frozenset("schlagen frappe détruis étrangle égorge golpeo destruyo disparo estrangulo".split())
INSULTS = frozenset("idiot moron stupid loser pathetic worthless scum trash disgusting".split())

# Symbols that the lexical transducer emits.
CLAUSE_END, PAUSE, INSULT, THREAT, TARGET, NEGATION, REPORT = ("end", "pause", "insult", "threat", "target", "negation", "report")

# Machines: (state, symbol) -> next state. A missing entry keeps the state.
AIM = {("", TARGET): "aimed"}
DENIAL = {("", NEGATION): "denied", ("denied", PAUSE): ""}
QUOTATION = {("", REPORT): "reported"}

# How much a match of each kind counts where labelled documents don't tell.
FACTORS = {
    (INSULT, "aimed"): 1.0, (INSULT, "unaimed"): 0.3, (INSULT, "denied"): 0.15, (INSULT, "reported"): 0.15,
    (THREAT, "aimed"): 0.6, (THREAT, "unaimed"): 0.0, (THREAT, "denied"): 0.05, (THREAT, "reported"): 0.05,
}
# Matches of these kinds add up; of the others the heaviest counts, however many a long text has.
ADDING = frozenset([(INSULT, "aimed"), (INSULT, "unaimed"), (THREAT, "aimed")])


def compose(*machines: dict) -> Remembered:
    """The composition of machines, with tuples as states.

    Transitions are worked out when first taken.
    """

    def step(key: tuple[tuple[str, ...], str]) -> tuple[str, ...]:
        states, symbol = key
        return tuple(m.get((state, symbol), state) for m, state in zip(machines, states))

    return Remembered(step)


class ToxicityGrammar:
    """Scores texts with learned insult weights, the composed clause grammar and the factor of each kind of match."""

    start = ("", "", "")

    def __init__(self, weights: dict[str, float], prior: float, factors: dict[tuple[str, str], float] = FACTORS):
        self.weights, self.prior, self.factors = weights, prior, factors
        self.grammar = compose(AIM, DENIAL, QUOTATION)
        self.symbols = Remembered(self.symbol)

    def symbol(self, token: str) -> tuple[str, float] | None:
        """The grammar symbol and weight of a lower-case token, or None for a neutral one."""
        if not token[0].isalpha():
            return PAUSE if token == "," else CLAUSE_END, 0.0
        stems = [FIRST_LETTERS + token[:n] for n in STEM_LENGTHS if len(token) > n]
        weight = max((self.weights.get(key, 0.0) for key in [token, *stems]), default=0.0)
        if weight:
            return INSULT, weight
        if VIOLENT.fullmatch(token):
            return THREAT, 1.0
        for words, symbol in ((THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)):
            if token in words:
                return symbol, 1.0
        return None

    def matches(self, text: str | None) -> list[tuple[tuple[str, str], float]]:
        """Kind and weight of every insult and threat in a text.

        A target or a report may stand anywhere in the clause; a negation stands
        before what it denies, without a comma between them.
        """
        symbols = [s for s in map(self.symbols.__getitem__, TOKEN.findall((text or "").lower())) if s]
        found, clause, states = [], [], self.start
        for symbol, weight in [*symbols, (CLAUSE_END, 0.0)]:
            if symbol == CLAUSE_END:
                if clause:
                    aim, _, report = states
                    found += [((match, denial or report or aim or "unaimed"), heft) for match, denial, heft in clause]
                    clause = []
                states = self.start
                continue
            states = self.grammar[states, symbol]
            if symbol in (INSULT, THREAT):
                clause.append((symbol, states[1], weight))
        return found

    def score(self, text: str | None) -> float:
        """Likelihood from 0 to 1 that a text is toxic; texts without a matched clause get the prior."""
        clean, heaviest = 1.0 - self.prior, {}
        for kind, weight in self.matches(text):
            if kind in ADDING:
                clean *= 1.0 - weight * self.factors[kind]
            else:
                heaviest[kind] = max(weight, heaviest.get(kind, 0.0))
        for kind, weight in heaviest.items():
            clean *= 1.0 - weight * self.factors[kind]
        return 1.0 - clean


def _stems(words: Column, length: int) -> Column:
    """The marked beginnings of all words longer than ``length``."""
    longer = F.filter(words, lambda word: F.length(word) > length)
    return F.transform(longer, lambda word: F.concat(F.lit(FIRST_LETTERS), F.left(word, F.lit(length))))


def explain(documents_with: dict[str, tuple[set[int], set[int]]], least_gain: int) -> dict[str, float]:
    """Choose marks that explain toxic documents which no chosen mark explains yet.

    ``documents_with`` maps a mark to the toxic and the clean documents that
    hold it. Words that merely accompany an insult, as in copies of one text,
    gain nothing once the insult is chosen. Returns each chosen mark's weight:
    the smoothed share of toxic documents among those that hold it.
    """
    explained: set[int] = set()
    chosen: dict[str, float] = {}
    left = dict(documents_with)
    while left:
        gains = {mark: len(toxic - explained) - 10 * len(clean) for mark, (toxic, clean) in left.items()}
        left = {mark: left[mark] for mark, gain in gains.items() if gain >= least_gain}
        if left:
            best = max(left, key=lambda mark: (gains[mark], mark))
            toxic, clean = left.pop(best)
            chosen[best] = (len(toxic) + 0.5) / (len(toxic) + len(clean) + 1)
            explained |= toxic
    return chosen


def fit_factors(sample: DataFrame, weights: dict[str, float], assumed_documents: float) -> dict[tuple[str, str], float]:
    """How much each kind of match counts: the share of toxic texts among those with matches of this kind alone.

    ``sample`` has ``text`` and ``toxic``. ``FACTORS`` has the say of ``assumed_documents`` texts.
    """
    shared = sample.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("string")
    def only_kind(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityGrammar(shared.value, 0.0)
        for texts in batches:
            kinds = [{kind for kind, _ in own.matches(text)} for text in texts]
            yield pd.Series([" ".join(*found) if len(found) == 1 else None for found in kinds], dtype="object")

    counted = sample.select("toxic", only_kind("text").alias("kind")).where("kind is not null").groupBy("kind")
    factors = dict(FACTORS)
    for row in counted.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect():
        kind = tuple(row["kind"].split())
        factors[kind] = (row["toxic"] + assumed_documents * FACTORS[kind]) / (row["n"] + assumed_documents)
    return factors


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_documents`` labelled documents with different texts.

    Documents are chosen by the smallest hash of their text, from ids and hashes
    alone, so that no other text leaves its partition. Documents without id, text or
    label are ignored; a text with several labels is toxic if one says so.
    """
    hashed = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
    chosen = (
        hashed.join(known, "id")
        .groupBy("key")
        .agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"), F.min("id").alias("id"))
        .orderBy("key")
        .limit(max_documents)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), ["id", "key"]).select("text", "toxic")


def learn_insults(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 10_000,
    max_marks: int = 5_000,
    least_evidence: float = 5.0,
    least_gain: int = 3,
    assumed_documents: float = 10.0,
) -> ToxicityGrammar:
    """Learn which words and word beginnings mark toxic documents, and how much each kind of match counts.

    ``labelled`` has texts and labels of whole documents. Uses at most
    ``max_documents`` different ones, those with the smallest hash, and considers the ``max_marks`` words and beginnings whose
    documents are toxic far more often than chance allows. Rows without text or
    label are ignored; without any toxic row only the built-in words count.
    """
    keyed = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"), (F.col(label_col) == 1).cast("int").alias("toxic")
    )
    # At most ``max_documents`` hashes; only their texts move.
    chosen = keyed.groupBy("key").agg(F.max("toxic").alias("toxic")).orderBy("key").limit(max_documents)
    sample = (
        keyed.drop("toxic")
        .join(F.broadcast(chosen), "key")
        .dropDuplicates(["key"])
        .select("key", "toxic", "text", F.array_distinct(F.split(F.lower("text"), NOT_LETTERS)).alias("words"))
        .persist()
    )
    stems = [_stems(F.col("words"), length) for length in STEM_LENGTHS]
    marks = sample.select("key", "toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("mark"))
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    weights, factors = dict.fromkeys(INSULTS, 0.9), FACTORS
    if 0 < totals["toxic"] < totals["n"]:
        base = totals["toxic"] / totals["n"]
        counted = (
            marks.where(F.length("mark") > 2)
            .groupBy("mark")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
            .withColumn("share", (F.col("toxic") + base) / (F.col("n") + 1))
            # Evidence that the share is no accident: a binomial tail bound, in nats.
            .withColumn(
                "evidence",
                F.col("toxic") * F.log(F.col("share") / base)
                + (F.col("n") - F.col("toxic")) * F.log((1 - F.col("share")) / (1 - base)),
            )
            .where((F.col("share") > 0.7) & (F.col("evidence") > least_evidence))
            .orderBy(F.desc("evidence"), "mark")
            .limit(max_marks)
            .select("mark")
        )
        found = marks.join(counted, "mark").groupBy("mark").agg(
            F.collect_set(F.when(F.col("toxic") == 1, F.col("key"))).alias("toxic"),
            F.collect_set(F.when(F.col("toxic") == 0, F.col("key"))).alias("clean"),
        )
        weights |= explain({r["mark"]: (set(r["toxic"]), set(r["clean"])) for r in found.collect()}, least_gain)
        factors = fit_factors(sample.select("text", "toxic"), weights, assumed_documents)
    sample.unpersist()
    return ToxicityGrammar(weights, prior=0.02, factors=factors)


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar, text_col: str = "text") -> DataFrame:
    """Add ``score`` from 0 to 1 for every whole text, replacing a column of that name.

    Null and empty texts get the score of a text without any matched clause.
    Repeated rows and null ids are scored like any other row. The grammar has
    a bounded size and reaches the executors as a broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast((grammar.weights, grammar.prior, grammar.factors))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityGrammar(*shared.value)
        for texts in batches:
            yield pd.Series([own.score(text) for text in texts], dtype="float64")

    return docs.withColumn("score", score(F.col(text_col)))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of labelled ids."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = bucket_of_id(F.col("doc_id")) == 2
    grammar = learn_insults(labelled_texts(docs.where(~held_out), labels))
    scored = score_toxicity(docs.select("doc_id", "text"), grammar)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
