"""From raw documents to training batches: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output and the input directory. All but the last return the
`documents` columns. `run` checkpoints every stage to Parquet and reads it back, so a lost executor recomputes at most
part of one stage, and an interrupted run resumes after the last completed stage.

Every stage processes the full text, treats null text as empty, and treats a null id or source as a regular value. Extra
columns pass through unchanged, regardless of name, until `pack` ignores them. Duplicate rows are handled identically
until `deduplicate` keeps one, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm.corpus import read_documents, read_table, small_batches
from tidebook.llm.decontamination import drop_contaminated
from tidebook.llm.jaccard_join import drop_near_duplicates
from tidebook.llm.length_buckets import pack_documents
from tidebook.llm.quality_rules import QualityThresholds, filter_by_quality
from tidebook.llm.secret_scan import CONTACT_RULES, DEFAULT_RULES, redact_secrets
from tidebook.plans.run_log import TimedStep
from tidebook.session import build_session
from tidebook.sources import files
from tidebook.sources.store import Store

JOB_NAME = "corpus_pipeline"


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop null, short, repetitive and mostly boilerplate documents.

    This runs before deduplication, so the earliest document in a duplicate group is exempt from being dropped as
    boilerplate because of its own copies.
    """
    return _recompute_n_chars(
        filter_by_quality(docs, limits=QualityThresholds(spare_originals=True))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of duplicate rows, exact duplicates and near-duplicates."""
    with small_batches(spark):
        return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, leaving the rest unchanged."""
    with small_batches(spark):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials, email addresses, and card and phone numbers with a placeholder. No rows are dropped."""
    return _recompute_n_chars(redact_secrets(docs, (*DEFAULT_RULES, *CONTACT_RULES)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Convert each row to one or more token sequences and assign each a position in a length-bucketed batch."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return the packed training sequences for the `documents` table in `sf_dir`; empty if there are no documents.

    Each stage is published under its name, with a run log entry, to the store at `out_dir` or, by default, to a new one
    under `spark.checkpoint.dir`. Stages already in the store are skipped, so changed input requires a new store.
    Raises ValueError if the store was created from a different input directory.
    """
    store = Store(spark, out_dir)
    input_path = files.qualify_path(spark, sf_dir)
    input_key = f"{JOB_NAME}.input"
    if store.note(input_key, input_path) != input_path:
        raise ValueError(
            f"{store.root} holds the stages of {store.note(input_key)}, not of {input_path}."
        )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in store:
            step = TimedStep(JOB_NAME, name)
            with store.publishing() as draft:
                output_df = draft.replace(name, stage(spark, docs, sf_dir))
                step.record(
                    draft, "SUCCESS", rows_in=docs.count(), rows=output_df.count()
                )
                draft.note(input_key, input_path)
        docs = store.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and output paths."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="the store that receives every stage"
    )
    args = parser.parse_args(argv)
    spark = build_session(JOB_NAME)
    run(spark, args.data, args.out)
    store = Store(spark, args.out)
    for name, _ in STAGES:
        print(
            name,
            store.read(name).count(),
            *(f"{store.root}/{folder}" for folder in store.folders(name)),
            sep="\t",
        )


if __name__ == "__main__":
    main()
