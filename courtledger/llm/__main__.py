"""Run a corpus job and write its output as Parquet: ``python -m courtledger.llm JOB CORPUS OUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from courtledger.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.token_counts,
        queries.benchmark_decontamination,
        queries.license_scan,
        queries.url_filter,
        queries.chat_examples,
        queries.quality_rules,
        queries.sharding,
        queries.substring_dedup,
        queries.simhash_dedup,
        queries.source_mixing,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m courtledger.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "corpus", help="the folder with the corpus's <table>.parquet tables"
    )
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    JOBS[args.job](spark, args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
