import random
from fractions import Fraction
from itertools import combinations

import pytest

from lakemirror.llm.rare_shingles import RareShingles


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 2)])
def test_candidate_groups_cover_all_similar_pairs_of_distinctive_documents(
    spark, threshold
):
    rng, sets = random.Random(1), []
    for topic in range(150):
        words = [f"common{n}" for n in range(rng.randint(0, 12))]
        words += [f"own{topic}-{n}" for n in range(rng.randint(1, 8))]
        sets += [
            set(rng.sample(words, max(1, len(words) - rng.randint(0, 4))))
            for _ in range(5)
        ]
    rows = [(n, n // 2, " ".join(sorted(words))) for n, words in enumerate(sets)]
    docs = spark.createDataFrame(rows, "doc_id long, component long, text string")
    rare_shingles = RareShingles.of(docs, 1, threshold, max_group=5)

    distinctive_ids = sorted(row.doc_id for row in rare_shingles.distinctive.collect())
    groups = [row.doc_ids for row in rare_shingles.groups.collect()]
    similar_pairs = {
        (left, right)
        for left, right in combinations(distinctive_ids, 2)
        if left // 2 != right // 2
        and len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    }
    assert len(similar_pairs) > 100 and len(distinctive_ids) < len(sets)
    assert similar_pairs <= {
        pair for group in groups for pair in combinations(group, 2)
    }
    assert max(map(len, groups)) <= 5
