"""Convert raw documents to token ids: quality filtering, line dedup, near dedup, mixing and BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last preserve the input schema and recompute ``n_chars``. Null and empty texts fail the quality
rules, exact duplicate rows are removed during near dedup, and empty input produces empty output.
See the individual operators for how they handle ties, null ids and long texts.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyrictide.llm import byte_bpe
from lyrictide.llm.documents import add_doc_key, restore_doc_columns, text_or_empty
from lyrictide.llm.line_dedup import dedup_lines
from lyrictide.llm.near_dedup import drop_near_duplicates
from lyrictide.llm.quality import evaluate_quality
from lyrictide.llm.queries import balanced_mixture, load_byte_ranks, read_table
from lyrictide.runtime import build_session, new_work_folder

OPERATOR_INPUTS = ("doc_id", "source", "lang", "topic")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop documents that fail the quality rules."""
    return _apply_filter(docs, lambda df: evaluate_quality(df).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    should_keep = (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    return _apply_filter(docs, lambda df: dedup_lines(df).filter(should_keep))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    return _apply_filter(docs, lambda df: balanced_mixture(df).filter("kept"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether the encoding round-trips."""
    ranks = load_byte_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    checks = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": F.col("decoded") == text_or_empty().cast("binary"),
    }
    return decoded.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_targets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared work folder."""
    docs = read_table(spark, sf_dir)
    folder = new_work_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


def _apply_filter(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator``'s row filtering and text changes, dropping any columns it adds."""
    input_cols = {name: F.col(name) for name in OPERATOR_INPUTS if name in docs.columns}
    filtered_docs = restore_doc_columns(operator(add_doc_key(docs, **input_cols)), docs)
    if "n_chars" not in docs.columns:
        return filtered_docs
    return filtered_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
