"""Command-line entry point for the corpus queries. Each result is stored under its query's name."""

from muster.cli import main
from muster.llm import queries

COMMANDS = {
    query.__name__: query
    for query in (
        queries.balanced_shards,
        queries.benchmark_leaks,
        queries.document_licenses,
        queries.nearest_vectors,
        queries.packed_pieces,
        queries.pseudonymized_documents,
        queries.secret_spans,
        queries.simhash_components,
        queries.token_counts,
        queries.toxicity_scores,
    )
}

if __name__ == "__main__":
    main(functions=COMMANDS)
