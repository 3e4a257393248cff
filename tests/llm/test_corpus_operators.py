"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import collections
import hashlib
import itertools
import os
import pathlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from folio.llm import (
    bpe,
    fingerprints,
    html_extraction,
    language_id,
    quality_rules,
    source_mixing,
    suffix_dedup,
    suffix_sort,
    toxicity,
    url_filter,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_text(draw, words, letters="abcdeé"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages, copies, runs of one word, null and empty ones."""
    draw = random.Random(5)
    passages = [made_up_text(draw, 60) for _ in range(4)]
    found = [None, "", " \n\t", "short", "An " * 150, "An " * 90]
    for i in range(70):
        text = made_up_text(draw, draw.randint(1, 60))
        if i % 2:
            passage = draw.choice(passages)
            start = draw.randint(0, 40)
            text += "\n" + passage[start : start + draw.randint(150, 330)] + made_up_text(draw, 5)
        found.append(text)
        if i % 9 == 0:
            found += [text, text + " end"]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_deep_shallow_order_equals_sorting():
    draw = random.Random(3)
    for _ in range(500):
        base = bytes(draw.choice(b"ab") for _ in range(90)) * 2
        strings = [base[: draw.randint(0, len(base))] + draw.choice([b"", b"a", b"c"]) for _ in range(draw.randint(1, 12))]
        order = suffix_sort.deep_shallow_order(strings)
        assert sorted(order) == list(range(len(strings)))
        assert [strings[i] for i in order] == sorted(strings)


def test_repeated_passages_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    cut = {r["doc_id"]: r for r in suffix_dedup.remove_repeated_passages(docs).collect()}
    for i, d in enumerate(data):
        gone = set()
        for start in range(len(d) - 199):
            if counts[d[start : start + 200]] > 1:
                gone.update(range(start, start + 200))
        assert bytes(cut[i]["kept"]) == bytes(b for at, b in enumerate(d) if at not in gone)
        assert cut[i]["n_spans"] == sum(at - 1 not in gone for at in gone)


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {str(path) for folder in folders for path in pathlib.Path(folder).rglob("shuffle_*.data")}


def test_quality_counts_equal_plain_counting(docs, texts):
    for row in quality_rules.clean_lines(docs).collect():
        text = texts[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))


def test_symbol_lines_are_removed_and_prose_is_kept(spark):
    prose = "The words of this line end as sentences do.\n" + " ".join(f"word{i}" for i in range(80)) + "."
    symbols = "\n".join(" ".join(f"w{i}{j}***" for i in range(30)) for j in range(3))
    docs = spark.createDataFrame([(1, prose), (2, symbols)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.clean_lines(docs).collect()} == {1: True, 2: False}


def test_long_lines_of_prose_are_kept_in_every_script(spark):
    # Made-up prose: Hindi ends sentences with a danda, Thai with a space.
    hindi = "\n".join(f"यह पुस्तक संख्या {i} के बारे में एक लंबा वाक्य है जिसे हमने परीक्षा के लिए यहाँ पर ध्यान से लिखा है।" for i in range(9))
    thai = "\n".join(f"หนังสือเล่มที่ {i} นี้เขียนขึ้นเพื่อ การทดสอบ และมีประโยคยาว ที่ไม่มี เครื่องหมายวรรคตอน เหมือนภาษาอื่น ๆ ในโลก" for i in range(9))
    bare = "\n".join(" ".join(f"word{i}x{j}" for i in range(20)) for j in range(9))
    docs = spark.createDataFrame([(1, hindi), (2, thai), (3, bare)], "doc_id bigint, text string")
    rows = {r["doc_id"]: (r["lost_share"], r["cleaned_text"]) for r in quality_rules.clean_lines(docs).collect()}
    assert rows == {1: (0.0, hindi), 2: (0.0, thai), 3: (1.0, "")}


def test_tokens_equal_the_tokenizers_library(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["It's ÉTÉ, ΣΑΣ!", "a<|endoftext|>b", "x\x1cy\u3000z", "e\u0301\u00a0ﬁ½", "a" * 500, "\x00\x7f'S"]
    every = [*texts, *odd]
    docs = spark.createDataFrame(list(enumerate(every)), "doc_id bigint, text string")
    for row in bpe.encode_and_decode(docs).collect():
        ids = library.encode(every[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == " ".join(map(str, ids))
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_fingerprints_ignore_paragraph_order_and_allow_edits(spark):
    rows = [(1, "one\ntwo\nthree"), (2, "three\none\ntwo"), (3, "one\ntwo"), (4, "three"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found[1]["fingerprint"] == found[2]["fingerprint"] != found[3]["fingerprint"]
    assert [a + b for a, b in zip(found[3]["lanes"], found[4]["lanes"])] == found[1]["lanes"]
    assert found[5]["fingerprint"] == found[6]["fingerprint"]


def test_next_document_follows_by_descending_id(docs, texts):
    following = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next_document(docs).collect()}
    assert following == {i: texts[i - 1] or "" for i in range(len(texts))}


def test_mix_meets_targets_within_two_copies(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randint(0, 60), ["a", "b", "c", None][i % 4]) for i in range(800)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    sums = collections.defaultdict(int)
    for row in mixed.collect():
        assert row["copies"] in (0, 1, 2)
        sums[row["target"], row["source_size"]] += row["copies"] * row["size"]
    assert len(sums) == 4
    for (target, _), taken in sums.items():
        assert taken == pytest.approx(target, rel=0.01)
    assert sum(target for target, _ in sums) == pytest.approx(1.5 * sum(size for _, size in sums))


def test_main_text_leaves_out_furniture_and_comments():
    page = (
        "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Head &amp; line</h1>"
        "<p>First  <b>bold</b>\ntext, with words.<br>More.<p>Second.<script>var a='</p>';</script></p>"
        "<div class='comments'><p>Nice article, really, thank you.</p></div></article><footer>&copy; Foot.</footer>"
    )
    assert html_extraction.main_text(page) == "Head & line\n\nFirst bold text, with words. More.\n\nSecond."
    assert html_extraction.main_text(None) == html_extraction.main_text("<p") == ""


@pytest.mark.parametrize(
    "start, end",
    [
        ("<body class='home no-sidebar'><article>", "</article></body>"),
        ("<body><div class='content-with-sidebar'><article>", "</article><div class='sidebar'><p>Aside.</p></div></div></body>"),
        ("<body><div class='content-with-sidebar'><div>", "</div><div class='sidebar'>Aside.</div></div></body>"),
        ("<body><main id='share'>", "</main><div class='ad'>Buy this.</div></body>"),
        ("<body><div class='has-sidebar'><article>", "</article></div><div class='promo'><p>Buy this.</p></div></body>"),
    ],
)
def test_layout_names_do_not_hide_the_main_text(start, end):
    paragraphs = ["The first paragraph, with some words.", "The second one, which has more of them."]
    page = f"<html>{start}{''.join(f'<p>{p}</p>' for p in paragraphs)}{end}</html>"
    assert html_extraction.main_text(page) == "\n\n".join(paragraphs)


def test_pages_may_leave_out_end_tags_or_stand_in_a_form():
    text = "The article, which has a sentence or two. And another, as long as this."
    article = f"<article><h1>Title</h1><p>{text}</article>"
    search = "<form action='/find'><label>Find pages, people and places.</label></form>"
    for page in (
        f"<html><head><title>t</title><meta charset='utf-8'><body>{article}",
        f"<head><title>t</title>{article}",
        f"<body>{search}{article}<form><p>Your comment, please.</p></form></body>",
        f"<body><form method='post'><nav>Home</nav>{article}</form></body>",
    ):
        assert html_extraction.main_text(page) == f"Title\n\n{text}"


def test_deeply_nested_and_long_pages():
    started = time.process_time()
    assert html_extraction.main_text("<div>" * 20_000 + "Deep, indeed." + "</div>" * 20_000) == "Deep, indeed."
    assert html_extraction.main_text("<div>word, " * 20_000).count("word,") == 20_000
    assert html_extraction.main_text(f"<p>{'word, ' * 200_000}</p>").count("word,") == 200_000
    assert time.process_time() - started < 10


@pytest.mark.parametrize("around", ["article", "main", "div"])
@pytest.mark.parametrize("part, block", [("section", "p"), ("ul", "li"), ("blockquote", "p")])
def test_title_and_introduction_stay_with_a_long_part(around, part, block):
    long = ["A sentence of the long part, which goes on."] * 200
    blocks = "".join(f"<{block}>{text}</{block}>" for text in long)
    page = (
        f"<body><div>Unrelated.</div><{around}><h1>Title</h1><p>Introduction.</p><{part}>{blocks}</{part}>"
        f"<ol><li>Source</li></ol></{around}></body>"
    )
    assert html_extraction.main_text(page).split("\n\n") == ["Title", "Introduction.", *long, "Source"]


def test_longest_rule_decides_a_url(spark):
    urls = ["https://A.Example.com/en/1", "http://www.example.com/en/2", "x://b.com", "h://n.net/fr/3?q", "nothing", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, url_filter.URL_RULES).collect()}
    assert found[0] == ("a.example.com", "example.com/en/", "block")
    assert found[1] == ("www.example.com", "www.example.com/en/", "allow")
    assert found[2] == ("b.com", None, "allow")  # the rule for com needs a path
    assert found[3] == ("n.net", "net/fr/", "block")
    assert found[4] == found[5] == ("", None, "allow")


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_every_language_is_learned_from_different_lines(spark):
    common = [("en", "The one line that every page of a site repeats.")] * 500
    rare = [("fr", "Une seule ligne dans une langue plutôt rare."), ("en", "Another line of English, seen only once.")]
    docs = spark.createDataFrame(common + rare, "lang string, text string")
    seen = []

    class Field(language_id.LanguageField):
        def train(self, passages, steps, seed):
            seen.extend(text for text, _ in passages)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "LanguageField", Field)
        assert language_id.train_language_field(docs, max_passages_per_language=2).labels == ["en", "fr"]
    assert sorted(seen) == sorted({text for _, text in common + rare})


def test_all_trigrams_of_a_long_word_count():
    assert language_id.word_features("a" * 60 + "b" + "a" * 9) != language_id.word_features("a" * 70)
    assert len(language_id.word_features("字" * 70)) == 7 + 70


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    rows = [(1, "Some words without a label.", None, "a", 27), (2, None, None, "a", None), (3, "12 + 3", None, "a", 6)]
    kept = corpus_pipeline.keep_texts_in_a_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert [(r["doc_id"], r["lang"]) for r in kept.collect()] == [(1, None)]


def test_languages_of_held_out_documents(spark, tables):
    found = language_id.document_languages(spark, tables).where("held_out")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_clean_held_out_documents_are_not_toxic(spark, tables):
    found = toxicity.document_toxicity(spark, tables).where("held_out")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts.get((0, 1), 0) == 0
    assert counts[1, 1] > counts.get((1, 0), 0)


# The sentences of the next two tests are made up.
@pytest.mark.parametrize(
    "text, toxic",
    [
        ("You are an idiot.", True),
        ("What an idiot you are!", True),
        ("I will kill you.", True),
        ("You, I will hurt.", True),
        ("You are not smart, you are an idiot.", True),
        ("You are not an idiot.", False),
        ("You are not a stupid loser. " * 30, False),
        ("The witness said that someone had called them an idiot.", False),
        ("I would never hurt you.", False),
        ("We kill the process and beat the eggs. " * 30, False),
    ],
)
def test_clause_decides_whether_an_insult_or_threat_is_toxic(text, toxic):
    grammar = toxicity.ToxicityGrammar(dict.fromkeys(toxicity.INSULTS, 0.9), prior=0.02)
    assert (grammar.score(text) >= 0.3) == toxic


def test_labels_decide_how_much_an_unaimed_insult_counts(spark):
    for toxic in (0, 1):
        rows = [(f"Stupid weather number {i}.", toxic) for i in range(40)]
        rows += [(f"You idiot {i}.", 1) for i in range(40)] + [(f"Good day to you {i}.", 0) for i in range(40)]
        rows = [(text.translate(str.maketrans("0123456789", "abcdefghij")), label) for text, label in rows]
        grammar = toxicity.learn_insults(spark.createDataFrame(rows, "text string, toxic int"))
        assert (grammar.score("Stupid traffic.") >= 0.3) == bool(toxic)
        assert grammar.score("You idiot.") >= 0.3


def test_edit_digest_matches_text(spark, tables):
    row = fingerprints.fingerprint_edits(spark, tables).orderBy("doc_id").first()
    docs = spark.read.parquet(f"{tables}/documents.parquet").orderBy(F.desc("doc_id")).select("text").collect()
    text, following, half = docs[-1]["text"] or "", docs[0]["text"] or "", len(docs[-1]["text"] or "") // 2
    edited = text[: len(text) - half] + following[:half]
    assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_tokenizer_remembers_a_bounded_number_of_words():
    tokenizer = bpe.BpeTokenizer(bpe.read_specification())
    words = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghijklmnop", repeat=4), 60_000)]
    tokenizer.round_trip(" ".join(words))
    assert all(len(kept) <= 50_000 for kept in (tokenizer.pieces, tokenizer.chunks, tokenizer.compatible))


def test_tokenizer_encodes_a_frequent_word_once():
    tokenizer = bpe.BpeTokenizer(bpe.read_specification())
    encoded, encode_word = collections.Counter(), tokenizer.encode_word

    def counted(word):
        encoded[word] += 1
        return encode_word(word)

    tokenizer.encode_word = counted
    rare = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghijklmnopqr", repeat=4), 104_000)]
    for start in range(0, len(rare), 1000):
        tokenizer.round_trip("frequent " + " ".join(rare[start : start + 1000]))
    assert encoded["frequent" + bpe.WORD_END] == 1
