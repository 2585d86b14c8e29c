"""Build training sequences from raw documents: quality filtering, line deduplication, near-deduplication and packing.

Each stage takes the session, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns, regardless of their names. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgebook.llm import line_dedup, packing, quality, queries, simhash
from lodgebook.sources.scratch import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents, including null, empty and very short texts. Duplicates get the same result."""
    return quality.filter_by_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Update ``n_chars`` and drop documents left blank.

    Documents with nothing to remove are unchanged, even if their text is null or empty. Duplicate rows get the same result.
    """
    deduped_df = line_dedup.delete_repeated_runs(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")
    )
    is_unchanged = F.size("deleted_runs") == 0
    columns = {name: F.col("rest").getField(name) for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(n_chars)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence. ``packing.assemble_sequences`` concatenates their token ``ids``.

    Null or empty text yields only the end token. Duplicate rows are packed separately, and extra columns are ignored.
    """
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    ).selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage as Parquet and reading it back.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = queries.read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_result(stage_fn, spark, docs, sf_dir)
    return docs
