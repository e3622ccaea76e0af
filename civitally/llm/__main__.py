"""Apply a text operator to a corpus directory: ``python -m civitally.llm JOB CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from civitally.llm import corpus, queries
from civitally.llm.fingerprints import fingerprint
from civitally.llm.sharding import write_shards
from civitally.llm.token_files import write_token_files
from civitally.session import build_session

_REPORTS = {
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "languages": queries.document_languages,
    "repeats": queries.repeated_passages,
    "similar": queries.similar_documents,
    "leaks": queries.benchmark_leaks,
    "pieces": queries.sentence_pieces,
}

_OTHER_JOBS = {
    "fingerprints": "Each document's fingerprint.",
    "shards": "All documents in shards that are even in bytes, tokens and rows.",
    "token-files": "All documents' token ids as flat binary files.",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="civitally.llm", description="Training data preparation"
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    summaries = {name: query.__doc__ for name, query in _REPORTS.items()} | _OTHER_JOBS
    for name, summary in summaries.items():
        job = jobs.add_parser(name, help=summary, description=summary)
        job.add_argument(
            "corpus", help="folder of the tables documents, labels and benchmark"
        )
        job.add_argument("output", help="new folder for the result")
    jobs.choices["shards"].add_argument("--shards", type=int, required=True)
    jobs.choices["token-files"].add_argument(
        "--tokenizer", required=True, help="its JSON file"
    )
    jobs.choices["token-files"].add_argument("--end-id", type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job."""
    options = build_parser().parse_args(argv)
    spark = build_session()
    if options.job in _REPORTS:
        _REPORTS[options.job](spark, options.corpus).write.parquet(options.output)
        return
    docs = corpus.read_table(spark, options.corpus, "documents")
    if options.job == "fingerprints":
        fingerprints = docs.select("doc_id", fingerprint("text").alias("fingerprint"))
        fingerprints.write.parquet(options.output)
    elif options.job == "shards":
        write_shards(docs, options.output, options.shards)
    else:
        write_token_files(docs, options.output, options.tokenizer, options.end_id)


if __name__ == "__main__":
    main()
