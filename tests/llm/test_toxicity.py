"""Tests for the toxicity grammar and lexicon learning. The abusive sentences are synthetic test data."""

from __future__ import annotations

import os
import random
from itertools import pairwise, product
from statistics import mean
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from batchgauge.llm.queries import toxicity_scores
from batchgauge.llm.toxicity import grammar, scoring
from batchgauge.llm.toxicity.grammar import Grammar
from batchgauge.llm.toxicity.scoring import (
    SEED_LEXICON,
    score_toxicity,
    drop_toxic,
    learn_lexicon,
)
from batchgauge.llm.toxicity.transducer import ANY, Arc, Transducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("What an idiot.", 1),
        ("You are such an IDIOT!", 1.5),
        ("you’re a stupid idiot", 3),
        ("Idiot, you.", 1.5),
        ("You are not an idiot.", 0.15),
        ("I don't think you are stupid", 0.15),
        ("Not today. You are an idiot", 1.5),
        ("She said he is an idiot", 0.3),
        ("She said hello but he is an idiot", 1.5),
        ('The word "idiot" is rude', 0.2),
        ('"Hello" idiot', 1),
        ('She said "Go home. Now! You are an idiot."', 0.3),
        ('"Go home." You are an idiot.', 1.5),
        ('It is 5" long. You are an idiot.\n\nShe is "fine".', 1.5),
        ("I will kill you", 1.5),
        ("I am going to hurt your family", 1.5),
        ("I will never hurt you", 0.15),
        ("He wrote: I will kill you", 0.3),
        ("Loud music can hurt your ears", 0.6),
        ("We will kill the process", 0),
        ("Skill, closer, trashcan and scumble", 0),
    ],
)
def test_term_weight_depends_on_clause_context(text, weight):
    assert sum(
        terms.total() for _, terms in Grammar(SEED_LEXICON).attacks(text)
    ) == pytest.approx(weight)


@pytest.mark.parametrize(
    "attack",
    ["I will kill you", "you are not an idiot", 'the word "you idiot" is rude'],
)
def test_attack_weight_is_independent_of_clause_length(attack):
    parser = Grammar(SEED_LEXICON)
    weights = {
        sum(terms.total() for _, terms in parser.attacks("and " * count + attack))
        for count in range(601)
    }
    assert len(weights) == 1 and 0 not in weights


def run_transducer(transducer, symbols):
    paths = [(transducer.start, (), 1.0)]
    for symbol in symbols:
        paths = [
            (arc.target, (*out, arc.writes), weight * arc.weight)
            for state, out, weight in paths
            for arc in transducer.steps(state, symbol)
        ]
    return [(out, weight) for state, out, weight in paths if state in transducer.final]


def test_grammar_matches_applying_transducers_sequentially():
    class_by_word = {
        word: name
        for name, words in grammar.WORD_CLASSES.items()
        for word in words.split()
    }
    cascade = (
        grammar._INSULT_FST,
        grammar._THREAT_FST,
        grammar._TARGET_FST,
        grammar._NEGATION_FST,
        grammar._REPORTED_SPEECH_FST,
    )
    rng = random.Random(0)
    parser = Grammar(SEED_LEXICON)
    phrases = [
        *'you you are an idiot idiot will kill not said but " tree . .'.split(),
        "tree " * 270,
    ]
    for _ in range(60):
        words, expected = " ".join(rng.choices(phrases, k=25)).split(), 0
        for prev_end, end in pairwise(
            [-1, *(i for i, word in enumerate(words) if word == "."), len(words)]
        ):
            is_quoted = (
                words[: prev_end + 1].count('"') % 2 and '"' in words[prev_end + 1 :]
            )
            symbols = [
                class_by_word.get(word, "insult" if word == "idiot" else "word")
                for word in words[prev_end + 1 : end]
            ]
            for i, symbol in enumerate(symbols):
                if (
                    symbol == "word"
                    and "report" not in symbols[:i][-grammar.REPORTED_SPEECH_WINDOW :]
                ):
                    symbols[i] = "remote word"
            paths = [(["quote"] * is_quoted + symbols, 1.0)]
            for transducer in cascade:
                paths = [
                    (out, weight * stage_weight)
                    for inputs, weight in paths
                    for out, stage_weight in run_transducer(transducer, inputs)
                ]
            expected += sum(weight for _, weight in paths)
        assert sum(
            terms.total() for _, terms in parser.attacks(" ".join(words))
        ) == pytest.approx(expected)


def test_composition_matches_sequential_application():
    first = Transducer(
        [
            Arc(0, ANY, 0),
            Arc(0, "a", 0),
            Arc(0, "a", 1, "x", 2),
            Arc(1, ANY, 0, weight=3),
        ],
        final=[0],
    )
    second = Transducer(
        [
            Arc(0, ANY, 0),
            Arc(0, "x", 1, "y", 5),
            Arc(1, ANY, 1),
            Arc(1, "x", 1, weight=0),
        ],
        final=[1],
    )
    for symbols in product("ab", repeat=4):
        expected = [
            (out, w * v)
            for intermediate, w in run_transducer(first, symbols)
            for out, v in run_transducer(second, intermediate)
        ]
        assert sorted(run_transducer(first.compose(second, "ab"), symbols)) == sorted(
            expected
        )


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row["doc_id"]: row for row in read_sample_rows(data_dir, "labels")}
    rows = toxicity_scores(spark, data_dir).collect()
    assert len(rows) == 10_000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert mean(label["toxic"] for label, predicted in held_out if predicted) >= 0.95
    assert (
        mean(
            predicted
            for label, predicted in held_out
            if label["toxic"] and label["quality"]
        )
        >= 0.95
    )
    # Some low-quality documents are labelled toxic even though they no longer contain any abusive words.
    assert mean(predicted for label, predicted in held_out if label["toxic"]) >= 0.9


def test_learns_unknown_stem_from_noisy_labels(spark):
    texts = [
        (
            f"{generate_text(n, 30)} zorb{'aeiou'[n % 5]}{n}"
            if n % 4 == 0
            else generate_text(n, 30)
        )
        for n in range(200)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (0, 0),
        (4, 1),
        (1, None),
        (None, 1),
        (200, 1),
        (999, 1),
    ]
    train_df = make_documents_df(spark, [*texts, None]).withColumn("toxic", F.lit("x"))
    lexicon = learn_lexicon(train_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    filtered_df = drop_toxic(
        make_documents_df(
            spark,
            ["you zorbling", "he is not a zorbling", generate_text(777, 30), "idiot"],
        ),
        lexicon,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def learn_lexicon_from_texts(spark, toxic_texts, clean_texts):
    labels = [
        (n, int(n < len(toxic_texts)))
        for n in range(len(toxic_texts) + len(clean_texts))
    ]
    return learn_lexicon(
        make_documents_df(spark, [*toxic_texts, *clean_texts]),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_heavily_duplicated_toxic_texts_do_not_bias_lexicon(spark):
    long_texts = [generate_text(seed, 3000) for seed in (1000, 1001)]
    duplicates = [
        f"You idiot. {long_texts[n % 2]} {n if n % 4 < 2 else ''}" for n in range(60)
    ]
    insult_texts = [
        f"{generate_text(n, 30)}. {'You' if n % 2 else 'What a'} zorbling"
        for n in range(20)
    ]
    lexicon = learn_lexicon_from_texts(
        spark,
        [*duplicates, *insult_texts],
        [generate_text(n, 30) for n in range(100, 200)],
    )
    filtered_df = drop_toxic(
        make_documents_df(spark, ["you zorbling", duplicates[0], *long_texts]), lexicon
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]


def test_learns_thousands_of_distinct_insults(spark):
    insults = [
        f"{digit}{first}{second}"
        for digit, first, second in product(range(8), *[ascii_lowercase] * 2)
    ]
    toxic_texts = [
        f"{target} {insult}" for insult in insults for target in ("you", "he is a")
    ]
    assert set(
        learn_lexicon_from_texts(
            spark, toxic_texts, [f"you know he is a friend {n}" for n in range(6000)]
        )
    ) >= set(insults)


def test_collected_term_count_is_bounded_by_sample_size(spark, monkeypatch):
    term_counts = []
    monkeypatch.setattr(
        scoring,
        "Grammar",
        lambda terms: term_counts.append(len(terms)) or Grammar(terms),
    )
    texts = [f"{target} q{n}" for n in range(100) for target in ("you", "he is a")]
    learn_lexicon(
        make_documents_df(spark, texts),
        spark.createDataFrame([(n, 1) for n in range(200)], LABEL_SCHEMA),
        max_examples=20,
    )
    assert (
        len(SEED_LEXICON)
        < term_counts[0]
        <= len(SEED_LEXICON) + 10 + len("you he is a".split())
    )


def test_learns_insult_present_in_only_some_near_duplicates(spark):
    originals = [generate_text(n, 3000) for n in range(8)]
    toxic_texts = [
        f"{text}. You {word}"
        for n, text in enumerate(originals)
        for word in (n, "zorbling", n + 10, n + 20)
    ]
    lexicon = learn_lexicon_from_texts(
        spark, toxic_texts, [f"{text}. You" for text in originals]
    )
    filtered_df = drop_toxic(
        make_documents_df(spark, ["you zorbling", originals[0]]), lexicon
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_scores_full_text_and_preserves_non_toxic_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "fine",
        "fine",
        f"{generate_text(0, 100_000)} you idiot. Bye",
    ]
    df = make_documents_df(spark, texts, [None, *[1] * (len(texts) - 1)]).withColumn(
        "score", F.lit(1.0)
    )
    assert drop_toxic(df).collect() == df.collect()[:-1]
    (clause,) = df.select(F.inline(score_toxicity("text")["clauses"])).collect()
    assert clause.clause.endswith("you idiot") and clause.weight == 7.5
