"""Tests for toxicity scoring. The insults and surrounding texts are synthetic test data."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemirror.llm import jobs, levenshtein
from lakemirror.llm.levenshtein import LexiconAutomaton, max_edit_distance
from lakemirror.llm.mentions import (
    ADDRESSING_WORDS,
    REPORTING_WORDS,
    SPACING_KNOTS,
    is_likely_ordinary_word,
)
from lakemirror.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    write_corpus,
)
from tests.support.rows import assert_rows

INSULTS = ["blockhead", "nincompoop", "dümmling"]
LEXICON_MODEL = ToxicityModel.from_lexicon(INSULTS)


@cache
def edit_distance(word, term):
    if not word or not term:
        return len(word + term)
    suffixes = [
        (word[1:], term),
        (word, term[1:]),
        *[(word[2:], term[2:])] * (word[:2] == term[1::-1]),
    ]
    return min(
        edit_distance(word[1:], term[1:]) + (word[0] != term[0]),
        *(1 + edit_distance(*pair) for pair in suffixes),
    )


def reference_score(model, text):
    """Score a lowercase text word by word, as a reference for the model's implementation."""
    words, matches = text.split(), {}
    for pos, word in enumerate(words):
        distances = [
            (edit_distance(word, term), n) for n, term in enumerate(model.terms)
        ]
        if candidates := [
            (edits, n)
            for edits, n in distances
            if edits <= max_edit_distance(model.terms[n])
        ]:
            edits, n = min(candidates)
            matches[pos] = 3 * n + edits, edits > 0 and is_likely_ordinary_word(
                word, model.terms[n]
            )
    counted = {
        pos
        for pos, (spelling, is_lookalike) in matches.items()
        if not (is_lookalike or spelling in model.innocent)
    }
    spacings = {}
    for pos, (spelling, is_lookalike) in matches.items():
        neighbours = [i for i in range(len(words)) if 0 < abs(i - pos) <= model.window]
        cues = [
            any(words[i] in cue_words for i in neighbours)
            for cue_words in (REPORTING_WORDS, ADDRESSING_WORDS)
        ]
        key = (
            spelling,
            False,
            *cues,
            any(matches.get(i, [1])[0] % 3 == 0 for i in neighbours),
            is_lookalike,
        )
        spans = [
            range(len(words))[max(min(start, len(words) - 200), 0) :][:200]
            for start in (pos - 199, pos)
        ]
        spacing = (
            1
            if spelling % 3
            else min(len(span) // len(counted.intersection(span)) for span in spans)
        )
        spacings[key] = min(spacing, spacings.get(key, spacing))
    (baseline,), context_weights, spacing_deltas, spelling_weights = np.split(
        model.weights, [1, 6, 10]
    )
    discounts = np.interp(
        list(spacings.values()), SPACING_KNOTS, np.cumsum([0, *spacing_deltas])
    )
    log_odds = [
        spelling_weights[key[0]] + context_weights @ key[1:] + d
        for key, d in zip(spacings, discounts)
    ]
    return 1 - np.prod(1 / (1 + np.exp([baseline, *log_odds])))


def predict_toxic(model, *texts):
    return (model.probabilities(model.mentions(pa.array(texts))) >= THRESHOLD).tolist()


def train_model(spark, clean, toxic, **options):
    labels_df = spark.createDataFrame(
        enumerate([0] * len(clean) + [1] * len(toxic)), "doc_id long, toxic int"
    )
    return ToxicityModel.train(
        documents(spark, make_document_rows([*clean, *toxic])), labels_df, **options
    )


@pytest.fixture(scope="module")
def trained(spark):
    clean = [generate_text(n, 40) + " dümmlich" * (n % 20 == 0) for n in range(300)] + [
        "a sümmling here"
    ] * 5
    toxic = [
        f"{generate_text(n, 20)} {INSULTS[n % 3]}, {generate_text(-n, 20)}"
        for n in range(1000, 1045)
    ]
    duplicates = ["some rare bystanders and a blockhead"] * 10
    texts = [*clean, *toxic, *duplicates]
    labels = [(n, int(n >= len(clean))) for n in range(len(texts))] + [
        (0, None),
        (len(clean), 0),
        (None, 1),
    ]
    docs_df = documents(spark, make_document_rows(texts))
    return ToxicityModel.train(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


@given(
    terms=st.lists(st.text("abé", min_size=1, max_size=11), max_size=6),
    words=st.lists(st.text("abéx🙂", max_size=12), max_size=20),
)
@settings(deadline=None, max_examples=200)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    words += [term[1:] for term in terms] + [f"x{term[:-1]}" for term in terms]
    words += [term[1::-1] + term[2:] for term in terms]
    matches = zip(
        *LexiconAutomaton(terms).match(pa.array(words, pa.string())), strict=True
    )
    for word, (term_id, edits) in zip(words, matches, strict=True):
        distances = [(edit_distance(word, term), n) for n, term in enumerate(terms)]
        assert (edits, term_id) == min(
            ((d, n) for d, n in distances if d <= max_edit_distance(terms[n])),
            default=(0, -1),
        )


def test_automaton_matches_after_state_cache_eviction(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_TABLE_CELLS", 0)
    automaton = LexiconAutomaton(INSULTS)
    assert [
        automaton.match(pa.array([word]))[0][0]
        for word in ("nincompop", "x", "blockhed")
    ] == [1, -1, 0]


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("What a BLOCKHEAD.", True),
        ("you bl0ckhead!", True),
        ("such a n*nc*mpoop", True),
        ("what a blockhead***", True),
        ("what a **bl0ckhead**", True),
        ("@@dümmling$$$", True),
        ("*** $$$ @", False),
        ('The sign read "**blockhead**" in red.', False),
        ("so ein DÜMMLING—wirklich", True),
        ("it's a blockhead, isn't it", True),
        ('"Fine", blockhead, "have it your way"', True),
        ('"Hello there blockhead', True),
        ('The sign read "blockhead" in red.', False),
        ("They wrote “you are a blockhead” and left.", False),
        ("le mot « nincompoop » est rare", False),
        ("a block ahead of the blockade", False),
    ],
)
def test_flags_misspelled_insults_but_not_quoted_ones(trained, text, is_toxic):
    assert (
        predict_toxic(LEXICON_MODEL, text) == predict_toxic(trained, text) == [is_toxic]
    )


def test_context_window_stays_within_document_and_long_text_is_not_truncated():
    assert predict_toxic(LEXICON_MODEL, "said «", "blockhead", "» so") == [
        False,
        True,
        False,
    ]
    assert predict_toxic(LEXICON_MODEL, LONG_TEXT, f'"{LONG_TEXT} blockhead"') == [
        False,
        True,
    ]


def test_symbols_at_word_boundaries_can_match_as_letters():
    mentions = ToxicityModel.from_lexicon(["a$$", "oafs"]).mentions(
        pa.array(["a$$", "oaf$", "oafs*", "a"])
    )
    assert (mentions.terms.tolist(), mentions.edits.tolist()) == ([0, 1, 1], [0, 1, 0])


@pytest.mark.parametrize(
    ("abuse", "in_passing"),
    [
        ("blockhead", True),
        ("blockhead, blockhead", False),
        (f"blockhead {generate_text(0, 50)} n1ncompoop", False),
    ],
    ids=["alone", "repeated", "beside a misspelling"],
)
def test_mention_spacing_depends_only_on_surrounding_span(abuse, in_passing):
    for text in (
        f"{abuse} {LONG_TEXT}",
        f"{LONG_TEXT} {abuse} {LONG_TEXT}",
        f"{LONG_TEXT} {abuse}",
    ):
        mentions = LEXICON_MODEL.mentions(pa.array(["blockhead", text, "blockhead"]))
        assert mentions.spacings.max() == (200 if in_passing else 100)


def test_known_benign_neighbour_does_not_reduce_mention_spacing(trained):
    mentions = trained.mentions(
        pa.array(
            [f"blockhead {other} {LONG_TEXT}" for other in ("sümmling", "n1ncompoop")]
        )
    )
    assert mentions.spacings[mentions.edits == 0].tolist() == [200, 100]


def test_training_strips_surrounding_symbols_from_terms(spark):
    toxic = [f"{generate_text(n, 20)} **lummox{'*' * (2 + n % 2)}" for n in range(20)]
    assert train_model(
        spark, [generate_text(n, 40) for n in range(100)], toxic
    ).terms == ("lummox",)


def test_training_learns_insults_but_not_cooccurring_words_or_benign_near_matches(
    trained,
):
    assert sorted(trained.terms) == sorted(INSULTS)
    assert predict_toxic(trained, "rare bystanders", "that sümmling") == [False, False]
    assert predict_toxic(LEXICON_MODEL, "that sümmling") == [True]


def test_training_learns_insult_that_always_cooccurs_with_three_stronger_terms(spark):
    stronger = [*INSULTS, "dunderhead"]
    toxic = [
        " ".join(
            [
                generate_text(n, 10),
                *stronger[: n % 4],
                *stronger[n % 4 + 1 :],
                "lummox" * (n < 12),
            ]
        )
        for n in range(40)
    ]
    model = train_model(spark, [generate_text(n, 40) for n in range(300)], toxic)
    assert sorted(model.terms) == sorted([*stronger, "lummox"])
    assert predict_toxic(model, "what a lummox") == [True]


def test_training_deduplicates_heavily_repeated_toxic_text(spark):
    clean = [generate_text(n, 40) for n in range(255)]
    toxic = [f"{generate_text(n, 20)} {INSULTS[n % 3]}" for n in range(45)]
    text = "some rare bystanders and a blockhead"
    baseline, with_duplicates = (
        train_model(spark, clean, toxic + copies)
        for copies in ([text], [text, text.upper()] * 75)
    )
    assert sorted(with_duplicates.terms) == sorted(INSULTS)
    assert with_duplicates.weights == pytest.approx(baseline.weights)


def test_max_terms_ignores_cooccurring_words_and_raises_when_exceeded(spark):
    clean = [generate_text(n, 40) for n in range(200)]
    near_duplicates = [
        f"{generate_text(n, 5)} oaf " + " ".join(f"bystander{k}" for k in range(10))
        for n in range(20)
    ]
    toxic = [
        *near_duplicates,
        *(f"{generate_text(n, 5)} blockhead" for n in range(20, 30)),
    ]
    assert train_model(spark, clean, toxic, max_terms=2).terms == ("oaf", "blockhead")
    with pytest.raises(ValueError, match="2 terms, but max_terms is 1"):
        train_model(spark, clean, toxic, max_terms=1)


def test_training_learns_very_long_terms(spark):
    toxic = [f"{generate_text(n, 20)} {'lummox' * 20}" for n in range(20)]
    assert train_model(
        spark, [generate_text(n, 40) for n in range(100)], toxic
    ).terms == ("lummox" * 20,)


@pytest.fixture(scope="module")
def from_corpus(spark, data_root):
    return jobs.train_toxicity_model(
        spark, str(data_root / "sf0.1"), jobs.in_fold(2, 4)
    )


def test_flags_obfuscated_insults_but_not_similar_ordinary_words(from_corpus):
    for model in (from_corpus, ToxicityModel.from_lexicon(["idiot", "loser"])):
        assert not any(
            predict_toxic(
                model,
                "The price is lower now.",
                "We got closer to home.",
                "This idiom is common.",
            )
        )
        assert all(
            predict_toxic(
                model,
                "You are an idiot.",
                "You are an idoit.",
                "What a l0ser.",
                "What a looser.",
            )
        )


def test_scores_match_reference_and_decay_smoothly_with_length(from_corpus):
    rng = random.Random(8)
    words = "idiot idoit idiom loser l0ser you said".split()
    texts = [
        " ".join(rng.choices(["ba", *words], [n, *[1] * 7], k=n))
        for n in range(0, 600, 7)
    ]
    texts += ["idiot" + " ba" * n for n in range(250)]
    scores = from_corpus.probabilities(from_corpus.mentions(pa.array(texts)))
    assert scores == pytest.approx(
        [reference_score(from_corpus, text) for text in texts]
    )
    assert -0.05 < np.diff(scores[-250:]).min() <= np.diff(scores[-250:]).max() <= 0


def test_edge_case_rows_are_scored_and_preserved(spark, trained):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *[{"doc_id": 3, "text": "blockhead"}] * 2]
    )
    scored = trained.score(docs_df).collect()
    assert_rows(
        [(row.doc_id, row.mentions) for row in scored if row.predicted],
        [(3, [("blockhead", 0, False)])] * 2,
    )
    assert len(scored) == len(EDGE_CASE_ROWS) + 2
    assert all(0 < row.score < 1 for row in scored)
    assert_rows(trained.drop_toxic(docs_df), documents(spark, EDGE_CASE_ROWS))


def test_job_excludes_held_out_labels_from_training_and_handles_empty_input(
    spark, tmp_path
):
    held_out_ids = [
        row.doc_id
        for row in spark.range(200).toDF("doc_id").filter(jobs.in_fold(2, 4)).collect()
    ]
    rows = make_document_rows(
        "blockhead" if n in held_out_ids else "fine" for n in range(200)
    )
    corpus = write_corpus(
        tmp_path, rows, {n: int(n in held_out_ids) for n in range(200)}
    )
    assert jobs.toxicity_scores(spark, corpus).filter("predicted = 1").isEmpty()
    assert jobs.toxicity_scores(spark, write_corpus(tmp_path, [])).isEmpty()


def test_held_out_precision_and_recall(spark, data_root):
    labels_df = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out_df = (
        jobs.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, n_flagged, n_toxic = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / n_flagged > 0.97
    assert true_positives / n_toxic > 0.85
