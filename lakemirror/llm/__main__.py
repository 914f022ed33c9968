"""Command-line entry point for the corpus preprocessing jobs."""

from lakemirror.cli import run_command
from lakemirror.llm import jobs

COMMANDS = (
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.document_languages,
    jobs.subword_likelihoods,
    jobs.exact_duplicates,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.stored_token_ids,
    jobs.piece_ids,
    jobs.piece_round_trips,
    jobs.hard_negatives,
    jobs.dataset_manifest,
    jobs.verified_documents,
)

if __name__ == "__main__":
    run_command(
        {job.__name__: job for job in COMMANDS},
        "Prepare a corpus for language-model training with Spark.",
    )
