"""Pipeline stages on small made-up documents: what they keep, and that splits of the input don't matter."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from folio.llm import source_mixing, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_words(draw, count):
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Documents with near copies, repeated rows, and null and empty texts, ids and sources."""
    draw = random.Random(11)
    found = []
    for i in range(60):
        text = made_up_words(draw, 40)
        found.append((i, text, "en", ["web", "books", None][i % 3], len(text)))
        if i % 5 == 0:
            found.append((100 + i, text + " end", None, "web", len(text) + 4))
    return [*found, found[3], found[3], (None, None, None, None, None), (None, "", "en", "web", 0), (201, "12 34", None, "web", 5)]


def outcomes(spark, stage, rows):
    """What a stage keeps when the same rows come in different splits."""
    docs = spark.createDataFrame(rows, SCHEMA)
    return [Counter(map(tuple, stage(spark, docs.repartition(n), "").collect())) for n in (2, 5)]


def test_language_stage_drops_only_texts_without_letters(spark, rows):
    first, second = outcomes(spark, corpus_pipeline.keep_texts_in_a_language, rows)
    assert first == second
    assert {r[1] for r in first} == {r[1] for r in rows if r[1] and any(c.isalpha() for c in r[1])}
    assert all(r[2] == "en" for r in first)


def test_language_stage_runs_the_model_once(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    stage = corpus_pipeline.keep_texts_in_a_language(spark, docs, "")
    assert stage._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_one_of_each_near_duplicate_group_stays(spark, rows):
    first, second = outcomes(spark, corpus_pipeline.keep_one_near_duplicate, rows)
    assert first == second
    groups = Counter((r[1] or "").removesuffix(" end") for r in first.elements())
    assert groups == Counter({(r[1] or "").removesuffix(" end"): 1 for r in rows} | {"": 2})


def test_mixing_stage_takes_whole_copies(spark, rows):
    first, second = outcomes(spark, corpus_pipeline.mix_to_targets, rows)
    assert first == second
    given = Counter(rows)
    assert first and all(n <= 2 * given[row] for row, n in first.items())


def test_copies_do_not_depend_on_partitions(spark):
    """More documents of one size than share a run of rounding."""
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('two ', id) AS text", "'web' AS source")
    taken = [
        {r["doc_id"]: r["copies"] for r in source_mixing.mix_sources(docs.repartition(n), total_percent=70).collect()}
        for n in (2, 5)
    ]
    assert taken[0] == taken[1]
    assert sum(taken[0].values()) == pytest.approx(17_500, abs=10)


@pytest.mark.parametrize(
    "text", ["I am killing you.", "I will shoot you", "Ich töte dich!", "Je te tuerai.", "Te mataré", "They will be strangled, you too"]
)
def test_inflected_threats_are_toxic(text):
    grammar = toxicity.ToxicityGrammar(dict.fromkeys(toxicity.INSULTS, 0.9), prior=0.02)
    assert grammar.score(text) >= 0.3


def test_labelled_texts_are_bounded_and_different(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a"), (3, "b"), (None, "c"), (4, None), (5, "d")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 1), (5, None), (None, 1)], "doc_id int, toxic int")
    found = toxicity.labelled_texts(docs, labels)
    assert {tuple(r) for r in found.collect()} == {("a", 1), ("b", 0)}
    assert toxicity.labelled_texts(docs, labels, max_documents=1).count() == 1
