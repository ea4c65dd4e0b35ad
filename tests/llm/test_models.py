"""The learned operators: accuracy on texts held out from learning, and odd rows.  All texts
are made up for the tests."""

import os
import random

import numpy as np
import pytest

from quarry.llm.language_id import fit, identify_languages, letter_runs, read_pieces
from quarry.llm.quality_classifier import grade_documents
from quarry.llm.toxicity import drop_toxic_documents, score_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SYLLABLES = {"aa": "ka to mi ra ne su".split(), "bb": "schu wen ung gro lich".split()}
ODD = [(9001, None), (9002, ""), (9003, " 12 !? "), (None, "kato mira"), (9004, "kato " * 20_000)]


def prose(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    return [(i, prose(rng, "aa" if i % 2 else "bb", rng.randrange(30, 80)), "aa" if i % 2 else "bb") for i in range(400)]


def test_languages(spark, docs):
    df = spark.createDataFrame(docs + [(d, t, None) for d, t in ODD], "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    got = identify_languages(df, df.where("doc_id % 3 = 0"), VOCABULARY).collect()
    assert len(got) == len(docs) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == lang for r, (_, _, lang) in zip(got, docs))
    assert [r.lang_pred for r in got[len(docs):]] == ["und", "und", "und", "aa", "aa"]
    assert {r.lang_pred for r in identify_languages(df, df.limit(0), VOCABULARY).collect()} == {"und"}
    assert identify_languages(df.limit(0), df, VOCABULARY).collect() == []


def test_languages_with_long_words_in_another_script(docs):
    long_word = "აბგდევზთიკლმნოპჟრსტუფქღყშჩცძწჭხჯჰ"
    texts, languages = [t for _, t, _ in docs] + [f"{long_word} {long_word[::-1]}"], [l for _, _, l in docs] + ["cc"]
    for n in (len(docs), len(texts)):       # without and with a language that has such words
        model = fit(texts[:n], languages[:n], read_pieces(VOCABULARY))
        assert (model.p > 0).all()
        for _, text, language in docs[:2]:
            rows = model.word_rows(letter_runs(f"{text} {long_word}"))
            assert abs(rows).max() < 1e4
            if n == len(docs):
                assert model.best(rows)[0] == language
    assert model.best(model.word_rows([long_word]))[0] == "cc"


def test_word_scores_sum_all_segmentations(docs):
    pieces = read_pieces(VOCABULARY)
    model = fit([t for _, t, _ in docs], [l for _, _, l in docs], pieces)
    chance = dict(zip(pieces, model.p))

    def total(word):        # by every possible first piece
        if not word:
            return np.ones(2)
        return sum((chance[word[:n]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in chance), np.zeros(2))

    words = ["kato", "mirane", "wen", "a", "größe", "unglich"]
    rows = model.word_rows(words)
    np.testing.assert_allclose(rows[:, :2], [np.log(total(b" " + w.encode())) for w in words], rtol=1e-5)
    assert rows[:, 2].tolist() == [*map(len, words)]
    # A long word is scored whole, also beside short ones: each part alone leaves out what crosses the cut.
    long_word = "katomirane" * 30
    whole, begin, end = model.word_rows([long_word, long_word[:48], long_word[48:]])
    np.testing.assert_allclose(model.word_rows(["ka", long_word, "schu"])[1], whole)
    assert whole[2] == 300 and (whole[:2] != (begin + end)[:2]).all()


def test_languages_with_long_texts_only(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, "bb", 4000) if i % 5 == 0 else prose(rng, "aa", 40), "bb" if i % 5 == 0 else "aa") for i in range(60)]
    assert min(len(t) for _, t, language in rows if language == "bb") > 20_000
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(df, df.where("doc_id % 3 = 0"), VOCABULARY).collect()}
    assert got == {i: language for i, _, language in rows}


def test_toxicity(spark, docs):
    rng = random.Random(9)
    insults = ["blockhead", "nitwit", "dimwit", "numbskull"]
    rows = []
    for i, text, _ in docs:
        words = text.split()
        for _ in range(3 * (i % 5 < 2)):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows + ODD, "doc_id long, text string").selectExpr("*", "'x' as score")
    labels = spark.createDataFrame([(i, int(i % 5 < 2)) for i, _ in rows if i % 4] + [(9001, 1), (0, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_documents(df, labels).collect()}
    held = [i for i, _ in rows if i % 4 == 0]
    assert sum((got[i] >= 0.5) == (i % 5 < 2) for i in held) >= 0.98 * len(held)
    assert all(0 <= s <= 1 for s in got.values()) and max(got[i] for i, _ in ODD) < 0.5
    bent = spark.createDataFrame([(1, docs[0][1] + " n.i.t.w.i.t and block-head"), (2, docs[0][1] + " nittwit b l o c k h e a d")], "doc_id long, text string")
    learn = df.unionByName(bent.selectExpr("doc_id + 5000 as doc_id", "text", "'x' as score"))
    assert all(r.score >= 0.5 for r in score_documents(learn, labels).where("doc_id in (5001, 5002)").collect())
    kept = drop_toxic_documents(df, labels)
    assert kept.columns == df.columns and kept.count() == sum(s < 0.5 for s in got.values())
    assert score_documents(df.limit(0), labels).collect() == []
    assert all(r.score < 0.5 for r in score_documents(df, labels.limit(0)).collect())


def test_rare_labels_are_learned(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, "bb" if i % 400 == 7 else "aa", 40) + " nitwit blockhead nitwit" * (i % 400 == 9)) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    languages = identify_languages(df, df.selectExpr("*", "if(doc_id % 400 = 7, 'bb', 'aa') as lang"), VOCABULARY, max_docs=30)
    assert {r.doc_id for r in languages.where("lang_pred = 'bb'").collect()} == {i for i, _ in rows if i % 400 == 7}
    scores = score_documents(df, df.selectExpr("doc_id", "int(doc_id % 400 = 9) as toxic"), max_docs=150)
    assert {r.doc_id for r in scores.where("score >= 0.5").collect()} == {i for i, _ in rows if i % 400 == 9}
    grades = grade_documents(df, df.selectExpr("doc_id", "int(doc_id % 400 != 7) as grade"), max_docs=30).collect()
    low, high = ([r.tail_probability for r in grades if (r.doc_id % 400 == 7) == rare] for rare in (True, False))
    assert max(low) < min(high) and abs(sum(high + low) / len(grades) - 0.9975) < 0.01


def test_quality_grades(spark, docs):
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | ") + " | x", lambda t: t]
    rows = [(i, spoil[i % 3](t)) for i, t, _ in docs]
    df = spark.createDataFrame(rows + ODD, "doc_id long, text string").selectExpr("*", "1 as expected_grade")
    ratings = spark.createDataFrame([(i, i % 3) for i, _ in rows if i % 4] + [(0, None)], "doc_id long, grade int")
    got = {r.doc_id: r for r in grade_documents(df, ratings, good_grade=2).collect()}
    held = [i for i, _ in rows if i % 4 == 0]
    assert sum((got[i].tail_probability >= 0.5) == (i % 3 == 2) for i in held) >= 0.95 * len(held)
    assert sum(round(got[i].expected_grade) == i % 3 for i in held) >= 0.9 * len(held)
    assert len(got) == len(rows) + len(ODD) and grade_documents(df.limit(0), ratings).collect() == []
    assert len(grade_documents(df, ratings.limit(0)).collect()) == len(got)
