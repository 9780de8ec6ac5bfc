"""Run one corpus job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from featurekit.llm import queries
from featurekit.sources.files import exists

JOBS = {
    "quality": queries.document_quality,
    "repeated-lines": queries.documents_without_repeated_lines,
    "near-duplicates": queries.near_duplicates,
    "repeated-passages": queries.repeated_passages,
    "contamination": queries.contaminated_documents,
    "personal-data": queries.personal_data,
    "secrets": queries.secrets,
    "pack": queries.packed_documents,
    "archive": queries.archived_pages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Master, memory and other Spark settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="featurekit.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "output_dir", help="folder for result.parquet, and for any archives"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("featurekit.llm").getOrCreate()
    if exists(spark, result_path := f"{options.output_dir}/result.parquet"):
        parser.error(f"{result_path} exists already")
    extra_args = [f"{options.output_dir}/archives"] if options.job == "archive" else []
    JOBS[options.job](spark, options.data_dir, *extra_args).write.parquet(result_path)


if __name__ == "__main__":
    main()
