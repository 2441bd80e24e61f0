"""Tests for deobfuscation and toxicity detection. The insults are synthetic test data."""

import math
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from stakewatch.llm import deobfuscation, queries, tables, toxicity
from stakewatch.llm.deobfuscation import Deobfuscator
from stakewatch.llm.labelling import sample_labelled_documents, get_training_labels
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "oaf", "blockhead", "simpleton"]
LABEL_SCHEMA = "doc_id LONG, label INT"


@pytest.fixture(scope="module")
def model(spark):
    insults = [f"{INSULTS[n // 5 % 4]} " * (n % 5 == 0) for n in range(400)]
    texts = [
        (n, f"{generate_text(20, n)} {insults[n]}{generate_text(20, 1000 + n)}")
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (901, 0),
        (902, None),
        (None, 1),
    ]
    documents = with_conflicting_columns(make_df(spark, texts + EDGE_CASE_ROWS))
    return toxicity.fit_toxicity(documents, make_df(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize(
    ("observed", "restored"),
    [
        ("N1TW1T, 51mpl3t0n!", "nitwit simpleton"),
        ("ba n i t w i t. de", "ba nitwit de"),
        ('ba "n i t w i t", de (s i m p l e t o n)', "ba nitwit de simpleton"),
        ("n  i  t  w  i  t\r\nba s\ti\tm\tp\tl\te\tt\to\tn", "nitwit ba simpleton"),
        ("n i t w i t  o a f", "nitwit oaf"),
        (
            "nit\u200bwit sim\u00adple\u00adton ＯＡＦ nai\u0308ve",
            "nitwit simpleton oaf naïve",
        ),
        ("b.l.o.c.k.h.e.a.d o-a-f", "blockhead oaf"),
        ("niiiitwiiit oooaf", "nitwit oaf"),
        ("niitwit siimpleton blockheead", "nitwit simpleton blockhead"),
        ("ba ni twit de si mp le ton", "ba nitwit de simpleton"),
        ("block head, s impleton nitwi t 1984", "blockhead simpleton nitwit 1984"),
        ("$ 1 m p l 3 t 0 n", "simpleton"),
        ("bl()c|<head n*twit", "blockhead nitwit"),
        ("Bade-figo, in 1984 (naïve) ...", "bade figo in 1984 naïve"),
        (None, ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, observed, restored):
    assert Deobfuscator(model.characters).restore(observed) == restored


def test_cache_is_bounded_skips_long_words_and_does_not_affect_output(model):
    text = f"{generate_text(200, 1)} n1tw1t {'b4de' * 50}"
    deobfuscator = Deobfuscator(model.characters, remembered=10)
    assert deobfuscator.restore(text) == Deobfuscator(model.characters).restore(text)
    assert (
        len(deobfuscator) <= 10
        and "n1tw1t" in deobfuscator
        and "b4de" * 50 not in deobfuscator
    )


@pytest.mark.parametrize("observed", ["n1tw!t", "ba-de", "ooo4f", "|<e1u", "s*6o"])
def test_decode_finds_maximum_likelihood_path(model, observed):
    def enumerate_paths(offset):
        if offset == len(observed):
            return [("", 0.0)]
        arcs = deobfuscation._candidate_arcs(observed + " ", offset, math.log(0.05))
        return [
            (a + b, p + q)
            for length, a, p in arcs
            for b, q in enumerate_paths(offset + length)
        ]

    def log_likelihood(path):
        ngram_counts = deobfuscation.count_char_ngrams(pa.array([path[0]]))
        return (
            path[1]
            + ngram_counts[ngram_counts > 0] @ model.characters[ngram_counts > 0]
        )

    best_text, _ = max(enumerate_paths(0), key=log_likelihood)
    assert Deobfuscator(model.characters).decode(observed) == " ".join(
        best_text.split()
    )


def test_detects_obfuscated_and_embedded_insults_and_keeps_edge_case_rows(spark, model):
    toxic = [
        (1, "ba de n1tw1t"),
        (2, "go o a f"),
        (3, LONG_TEXT + " simpleton, bl0ckhead, oaf"),
    ]
    documents = with_conflicting_columns(make_df(spark, toxic + EDGE_CASE_ROWS))
    scored = toxicity.score_toxicity(documents, model)
    assert_conflicting_columns_preserved(scored, "Score")
    rows = scored.collect()
    assert len(rows) == len(toxic + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.predicted} == {1, 2, 3}
    assert len({row.score for row in rows if row.doc_id in (901, 902, 903)}) == 1
    non_toxic = toxicity.drop_toxic(documents, model)
    assert non_toxic.dtypes == documents.dtypes and non_toxic.count() == len(
        EDGE_CASE_ROWS
    )


def test_surrounding_clean_text_does_not_lower_toxicity_score(spark, model):
    passage = "ba nitwit de"
    texts = [passage, f"{passage} {LONG_TEXT}", f"{LONG_TEXT} {passage} {LONG_TEXT}"]
    scored = toxicity.score_toxicity(make_df(spark, enumerate(texts)), model)
    standalone, *embedded = sorted(
        scored.select("doc_id", "score", "predicted").collect()
    )
    assert all(row.predicted and row.score >= standalone.score for row in embedded)


@pytest.mark.parametrize("seed", range(5))
def test_evidence_equals_maximum_over_all_passages(seed):
    rng = np.random.default_rng(seed)
    counter = toxicity.TermCounter([" oaf ", " oaf", " nit+"])
    weights = rng.random(3)
    insults = rng.choice(["oaf", "oafs", "nitwit"], 14)
    parts = [f"{insult}{' ba' * int(10 ** rng.uniform(0, 4.3))}" for insult in insults]
    passages = (
        parts[start:end] + [insults[end]]
        for end in range(len(parts))
        for start in range(end + 1)
    )
    passage_exposures = (
        counter.exposures(" ".join(passage)).items() for passage in passages
    )
    max_evidence = max(
        sum(weights[term] * n for term, n in exposures)
        for exposures in passage_exposures
    )
    assert counter.evidence(" ".join(parts), weights) == pytest.approx(max_evidence)


def test_word_sharing_only_a_prefix_with_an_insult_does_not_match(model):
    counter = toxicity.TermCounter(model.terms)
    assert counter.exposures("nitwits") and not counter.exposures(
        "nitrate block simple"
    )


def test_learns_shared_prefix_of_rare_insults_without_flagging_prefix_alone(spark):
    texts = [
        (
            n,
            f"{generate_text(20, n)} mud {f'mud{generate_text(1, n)} ' * (n % 20 == 0)}{generate_text(20, 1000 + n)}",
        )
        for n in range(200)
    ]
    labels = make_df(spark, [(n, int(n % 20 == 0)) for n in range(200)], LABEL_SCHEMA)
    model = toxicity.fit_toxicity(make_df(spark, texts), labels)
    unseen = make_df(spark, [(1, "ba mudwump de"), (2, "mud ba mud de mud")])
    assert [row.doc_id for row in toxicity.drop_toxic(unseen, model).collect()] == [2]


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = make_df(spark, [])
    model = toxicity.fit_toxicity(empty_df, make_df(spark, [], LABEL_SCHEMA))
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    assert (
        toxicity.score_toxicity(make_df(spark, [(1, "oaf")]), model).first().predicted
        == 0
    )


def test_training_sample_is_bounded_and_excludes_held_out_labels(spark, sample_dir):
    labels = get_training_labels(tables.read_labels(spark, sample_dir), "toxic")
    sample = sample_labelled_documents(
        tables.read_documents(spark, sample_dir), labels, 50
    ).collect()
    assert len(sample) == 50
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5
        for row in chain(sample, labels.collect())
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, larger_dir):
    scored = queries.toxicity_scores(spark, larger_dir)
    test_set = (
        scored.where("held_out")
        .join(tables.read_labels(spark, larger_dir), "doc_id")
        .toPandas()
    )
    assert test_set.predicted[test_set.toxic == 1].mean() >= 0.85
    assert test_set.toxic[test_set.predicted == 1].mean() >= 0.95
