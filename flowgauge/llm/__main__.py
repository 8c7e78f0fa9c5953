"""Command-line entry point for the corpus jobs: ``python -m flowgauge.llm JOB DATA_DIR [options]``."""

import sys

from flowgauge.cli import main
from flowgauge.llm import queries

JOBS = (
    queries.page_texts,
    queries.document_quality,
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.source_mix,
    queries.packed_pieces,
)

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
