"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit --py-files footfall.zip corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing the ``documents`` and ``benchmark`` tables. Each stage takes the
SparkSession, the previous stage's output and that directory. Every stage except the last preserves its input
columns, regardless of their names, and all stages return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.measures import column_named
from footfall.llm.common.tables import checkpoint_rows, from_keyed_rows
from footfall.llm.common.tasks import use_small_batches
from footfall.llm.common.words import WORD_CHARACTER
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.quality import drop_low_quality
from footfall.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, packing_plan
from footfall.llm.simhash import drop_near_duplicates
from footfall.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    use_small_batches(spark)
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and recompute ``n_chars`` for modified documents.

    Documents left with no words, such as later copies or duplicate rows, are dropped. Unmodified documents
    pass through, including those with null or empty text.
    """
    row = F.struct(*map(column_named, docs.columns)).alias("row")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", row))
    is_modified = F.col("n_removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    retained_df = deduped_df.filter(~is_modified | F.col("text").rlike(WORD_CHARACTER))
    return from_keyed_rows(retained_df, {"text": F.col("text"), "n_chars": n_chars})


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents with no words form one cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or an excerpt of one. Null and empty texts are kept."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. Null or empty text counts as one token."""
    use_small_batches(spark)
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the placed pieces")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
