"""CLI entry point for the corpus jobs: ``python -m fleetloom.llm <job> <data folder>``."""

from fleetloom.cli import main
from fleetloom.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.secret_findings,
        queries.license_findings,
        queries.personal_data_findings,
        queries.quality_scores,
        queries.token_digests,
        queries.duplicate_groups,
        queries.page_texts,
        queries.benchmark_overlap,
        queries.embedding_neighbours,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
