"""Prepares documents for training a language model, in five stages.

1. ``quality``: rejects documents that read like bad text.
2. ``near_duplicates``: keeps one document of each group of near copies.
3. ``decontamination``: rejects documents that hold a passage of the benchmark.
4. ``personal_data``: replaces personal data in texts by its kind.
5. ``tokens``: encodes the texts.

Each stage is a function of ``(spark, docs, tables_dir)``.  All but the last return the columns of
``docs``; the last returns ``doc_id, n_tokens, ids``.  :func:`run` writes what a stage keeps to the
session's checkpoint folder and reads it again for the next, so a lost executor costs at most
the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runup.llm import bpe, decontamination, near_duplicates, personal_data, text_quality
from runup.operators.lineage import materialize


def _same_text(other_id: str, other_key: str) -> Column:
    """Joins documents to results by id and text, as an id may stand for several texts."""
    return F.col("doc_id").eqNullSafe(F.col(other_id)) & (F.xxhash64("text") == F.col(other_key))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to clash with no column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose probability of being good is below the threshold."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    name = _unused(docs, "quality")
    scored = text_quality.score_quality(docs, text_quality.fit_quality(docs, labels), name)
    return scored.where(F.col(name) >= text_quality.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group: that of the smallest id.  Texts without words all stay."""
    one_id, one_key = _unused(docs, "one_id"), _unused(docs, "one_key")
    groups = near_duplicates.near_duplicate_groups(docs)
    one = F.min(F.struct(F.col("doc_id").alias(one_id), F.col("text_key").alias(one_key))).alias("one")
    chosen = groups.where("kept and n_shingles > 0").groupBy("component_id").agg(one).select("one.*")
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = docs.where(worded).join(chosen, _same_text(one_id, one_key)).dropDuplicates([one_id, one_key])
    return kept.select(*docs.columns).unionByName(docs.where(~worded))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or all of a shorter one."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_passages(docs, decontamination.benchmark_windows(items))
    hit_id, hit_key = _unused(docs, "hit_id"), _unused(docs, "hit_key")
    hit = found.select(F.col("doc_id").alias(hit_id), F.col("text_key").alias(hit_key)).distinct()
    return docs.join(materialize(hit, "contaminated"), _same_text(hit_id, hit_key), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind, such as ``[EMAIL]``, and counts ``n_chars`` anew."""
    find = personal_data.span_finder(spark, personal_data.fit_field(docs))
    spans = _unused(docs, "spans")
    clean = docs.withColumn(spans, find(F.col("text"))).withColumn(
        "text", personal_data.redacted(F.col("text"), F.col(spans))
    )
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
