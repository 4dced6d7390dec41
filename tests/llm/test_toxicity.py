"""Test the automaton against edit distances, and scoring on handwritten and held-out examples. The insults are synthetic."""

import zlib
from random import Random

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_df
from tests.llm.building import (
    assert_extra_columns_preserved,
    with_extra_columns,
    make_documents_df,
    random_text,
    records,
)
from tickloom.llm import jobs, toxicity
from tickloom.llm.lexicon import LexiconAutomaton, Match, Term, best_match
from tickloom.llm.tables import read_training_labels
from tickloom.llm.toxicity import ToxicityModel


def prefix_edit_distances(term, word):
    """Return the edit distance from the term to each prefix of the word."""
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def scores(spark, texts, model=None):
    return [
        row["score"]
        for row in records(
            toxicity.score_toxicity(
                make_documents_df(spark, texts), model or ToxicityModel()
            )
        )
    ]


@given(
    st.lists(
        st.builds(
            Term, st.text("ab", min_size=1, max_size=13), st.just(1.0), st.booleans()
        ),
        max_size=8,
    ),
    st.lists(
        st.text("abc", min_size=1, max_size=14)
        | st.text("ab", min_size=4, max_size=13),
        max_size=20,
    ),
)
def test_automaton_matches_edit_distance_reference(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in [*words, *(term.text[:3] + "c" + term.text[3:-1] for term in terms)]:
        distances = {
            term: prefix_edit_distances(term.text[1:], word[1:])
            for term in terms
            if term.text[0] == word[0]
        }
        matches = [
            Match(term, min(row[:-1], default=99) if term.stem else row[-1])
            for term, row in distances.items()
        ]
        assert automaton.match(word) == best_match(
            match for match in matches if match.edits <= match.term.max_edits
        )


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark):
    abusive = [
        "You IDIOT!!!",
        "what a st00pid, id1ot move",
        "you are so stupd",
        "stuuuuupid fool",
        "shut up,wortless man",
    ]
    benign = [
        "The lower price suits a lover of idioms.",
        "Scunthorpe has a scuba club.",
        "It costs 1057.",
    ]
    assert min(scores(spark, abusive)) > 0.5 > max(scores(spark, benign))


def test_quoted_reported_and_negated_insults_are_not_flagged(spark):
    benign = [
        'The witness said he shouted "you idiot" and left.',
        "The word “moron” has a history.",
        "You are not stupid.",
    ]
    abusive = [
        'I read "the book" and you idiot never opened "the sequel" at all',
        "Only a moron would do that.",
    ]
    assert max(scores(spark, benign)) < 0.5 < min(scores(spark, abusive))


def test_training_learns_new_terms_without_overfitting_to_duplicate_documents(spark):
    rng = Random(2)
    duplicated_text = random_text(rng, 30)
    toxic = [
        f"{random_text(rng, 20)} zorblat{suffix}"
        for suffix in ["a", "en", "ish", "o"] * 5
    ]
    clean = [f"{random_text(rng, 20)} {'morow' * (i < 9)}" for i in range(200)]
    texts = [*toxic, *[f"{duplicated_text} zorblato"] * 30, *clean]
    labels = make_df(
        spark,
        doc_id=[*range(250), 0, None, 60],
        toxic=[*[1] * 50, *[0] * 200, 0, 1, None],
    )
    model = toxicity.train(make_documents_df(spark, texts), labels)
    actual = scores(
        spark,
        ["such a zorblatus", "such a moron", duplicated_text, "see you to morow"],
        model,
    )
    assert [score >= 0.5 for score in actual] == [True, True, False, False]


def test_scoring_handles_edge_case_inputs_without_truncation(spark):
    long_text = "fine words " * 200_000 + "you stupid idiot"
    docs = with_extra_columns(
        make_documents_df(spark, [long_text, long_text, "", None], [1, 1, 2, None]),
        "score",
        "toxic",
    )
    model = toxicity.train(docs, make_df(spark, doc_id=[2], toxic=[0]))
    rows = records(toxicity.score_toxicity(docs, model))
    assert [[hit["token"] for hit in row["hits"]] for row in rows] == [
        [400_001, 400_002]
    ] * 2 + [[], []]
    assert (
        rows[0]["score"]
        == rows[1]["score"]
        > 0.5
        > rows[2]["score"]
        == rows[3]["score"]
        > 0
    )
    assert_extra_columns_preserved(rows)
    assert records(toxicity.drop_toxic(docs, model)) == records(docs)[2:]
    assert (
        toxicity.train(docs.limit(0), make_df(spark, doc_id=[2], toxic=[0]).limit(0))
        == model
        == ToxicityModel()
    )
    assert scores(spark, []) == []


def test_job_meets_target_f1_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = records(jobs.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    }
    assert held_out.keys().isdisjoint(
        row["doc_id"] for row in records(read_training_labels(spark, sample_dir))
    )
    flagged_ids, toxic_ids = (
        {doc_id for doc_id in held_out if is_toxic[doc_id]}
        for is_toxic in (held_out, labels)
    )
    assert 2 * len(flagged_ids & toxic_ids) / (len(flagged_ids) + len(toxic_ids)) >= 0.8
