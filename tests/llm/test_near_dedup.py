import random
from itertools import combinations

import pytest

from lakemirror.llm import jobs, jobs_sql, near_dedup
from lakemirror.llm.near_dedup import (
    ChosenPathJoinConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    words_of,
)
from tests.support.rows import assert_matches_sql, assert_rows


def shingles(text):
    words = words_of(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(texts):
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged_ids = component_ids[left], component_ids[right]
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(shingle_sets))
    ]


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_job_matches_reference_sql(spark, sample_lake):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, sample_lake),
        sample_lake,
        jobs_sql.NEAR_DUPLICATE_GROUPS,
    )


def test_threshold_boundary_pairs_chains_and_edge_cases_match_brute_force(spark):
    # The shorter text shares 90 (at the threshold) or 89 (just below) of the longer text's 120 shingles.
    pairs = [
        generate_text(seed, n_words)
        for seed in range(200)
        for n_words in (124, 94 - seed % 2)
    ]
    chain = [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(300, 0, -10)
    ]
    texts = [
        *pairs,
        *chain,
        *EDGE_CASE_TEXTS,
        LONG_TEXT.upper() + " and more",
        LONG_TEXT[: len(LONG_TEXT) // 2],
    ]
    assert_rows(
        find_near_duplicates(documents(spark, make_document_rows(texts))),
        brute_force(texts),
    )


def test_splitting_or_tiling_large_nodes_preserves_all_matches(spark, as_if_large):
    passage = generate_text("passage", 150)
    near_threshold_texts = [
        apply_random_edits(passage, seed, 2 + seed % 3) for seed in range(60)
    ]
    shared_passage_texts = [
        f"{generate_text(seed, 60)} {passage}" for seed in range(60)
    ]
    texts = [*near_threshold_texts, *shared_passage_texts]
    assert_rows(
        find_near_duplicates(
            documents(spark, make_document_rows(texts)),
            ChosenPathJoinConfig(leaf_size=1),
        ),
        brute_force(texts),
    )


@pytest.fixture
def n_texts(monkeypatch):
    """Record the size of each candidate group sent to full-text verification."""
    original_confirm = near_dedup._confirm
    group_sizes = []

    def confirm_spy(groups, *args):
        group_sizes.extend(len(group.doc_ids) for group in groups.collect())
        return original_confirm(groups, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return group_sizes


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, n_texts):
    boilerplate = generate_text("boilerplate", 200)
    pages = [f"{boilerplate} {generate_text(seed, 50)}" for seed in range(400)]
    # A variant with 15 of a page's non-boilerplate words just meets the similarity threshold; 14 falls just below.
    variants = [
        f"{boilerplate} {generate_text(n, 15 - n % 2)} {generate_text(f'other {n}', 35 + n % 2)}"
        for n in range(20)
    ]
    # Stubs have too little unique content to distinguish them, and match only each other.
    stubs = [f"{boilerplate} {generate_text(f'stub {n}', 30)}" for n in range(2)]
    texts = [*pages, *variants, *stubs]
    expected = brute_force(texts)
    assert sum(not kept for *_, kept in expected) == 11
    assert_rows(
        find_near_duplicates(
            documents(spark, make_document_rows(texts)),
            ChosenPathJoinConfig(leaf_size=8),
        ),
        expected,
    )
    assert sum(n_texts) < 25 * len(texts)


@pytest.mark.parametrize("n_decoys", [0, 3])
def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, n_texts, n_decoys
):
    original = generate_text("original", 200)
    # Decoys have the lowest IDs, so they become the first pivots, but are slightly too short to match the rest.
    decoys = [generate_text("original", 150 - n) for n in range(n_decoys)]
    texts = (
        decoys
        + [apply_random_edits(original, seed, 1) for seed in range(1500)]
        + [original] * 1500
    )
    actual = find_near_duplicates(
        documents(spark, make_document_rows(texts)), ChosenPathJoinConfig(leaf_size=4)
    )
    group_sizes = actual.groupBy("component_id").count()
    assert_rows(group_sizes, [(0, n_decoys)] * bool(n_decoys) + [(n_decoys, 3000)])
    assert sum(n_texts) < (20 if n_decoys else 3) * 1500


def test_dedup_keeps_or_drops_rows_by_doc_id_and_keeps_null_ids(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[{"doc_id": 30, "text": "Twice the same row"}] * 2,
            {"text": "12 34 ?!"},
        ],
    )
    deduplicated = drop_near_duplicates(docs.filter("not doc_id <=> 4"))
    assert_rows(deduplicated, docs.filter("not doc_id <=> 4 and not doc_id <=> 30"))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathJoinConfig(recall=0.9).n_trees
        < ChosenPathJoinConfig().n_trees
        < ChosenPathJoinConfig(threshold=0.5).n_trees
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        ChosenPathJoinConfig(recall=1)
