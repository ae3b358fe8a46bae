"""The corpus pipeline: from raw documents to a deduplicated, decontaminated and weighted mix.

Each stage takes the documents its predecessor kept, as a table written to shared storage,
and returns those it keeps. The last stage adds each document's rate in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcensus.llm.common import stored, table
from nestcensus.llm.decontamination import decontaminate
from nestcensus.llm.mixing import label_domains, mix_to_targets
from nestcensus.llm.quality_rules import judge_quality
from nestcensus.llm.repeated_passages import remove_repeats
from nestcensus.llm.simhash import near_duplicates


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and resemble their language."""
    return docs.join(judge_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return docs.join(near_duplicates(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; documents with nothing left go.

    A character cut in half by a passage's edge is dropped whole.
    """
    others = [c for c in docs.columns if c != "text"]
    left = remove_repeats(docs.select("doc_id", "text", F.struct(*others, F.col("text").isNull().alias("_no_text")).alias("_row")), carried="_row").where((F.octet_length("kept") > 0) | (F.col("n_bytes") == 0))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\uFFFD"), F.lit(""))
    text = F.when(F.size("spans") > 0, whole).when(~F.col("_row._no_text"), F.col("kept").cast("string"))
    kept = left.select("_row.*", text.alias("text"),
                       (F.size("spans") > 0).alias("_cut"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("_cut"), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item, exact or with a word changed, dropped or inserted."""
    found = decontaminate(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit = 0 AND size(near_items) = 0").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the rate at which each should be drawn."""
    rates = mix_to_targets(docs, label_domains(table(spark, sf_dir, "labels")))
    added = ["tokens", "posterior", "rate"]
    return docs.drop(*added).join(rates.select("doc_id", *added).dropDuplicates(["doc_id"]), "doc_id")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
