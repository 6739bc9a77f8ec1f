"""Preparation of a document table for training a language model.

The stages run in the order of ``STAGES``. Each takes ``(spark, docs, tables_dir)``, works
on all that the one before kept, and returns the documents it keeps with the columns of
the documents table; the last one returns their token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm import bpe, decontamination, jobs, quality, secret_scan, simhash
from cyclewise.llm.columns import named, numbered
from cyclewise.workspace import new_location


def _name() -> str:
    return f"_{uuid.uuid4().hex}"


def _packed(docs: DataFrame, name: str) -> DataFrame:
    """What the stages read of ``docs``, and all but the text as one column called ``name``,
    so that a stage's results can't replace columns of the documents."""
    rest = F.struct(*(named(c) for c in docs.columns if c != "text"))
    return docs.select(rest.alias(name), "doc_id", "text", "lang")


def _unpacked(kept: DataFrame, name: str, docs: DataFrame) -> DataFrame:
    """``kept`` with the columns of ``docs``, and lengths that match its texts."""
    own = {c: F.col(name)[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in own:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        own["n_chars"] = F.coalesce(length, own["n_chars"])
    return kept.select(*(own[c].alias(c) for c in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language looks poor or toxic."""
    own = _name()
    judged = quality.judge(_packed(docs, own), jobs.table(spark, tables_dir, "labels"))
    return _unpacked(judged.filter("kept"), own, docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates, whatever its doc_id."""
    row = _name()
    rows = numbered(docs, row)
    groups = simhash.near_duplicates(rows, shingle=3, distance=3, key=row)
    first = groups.filter(F.col(row) == F.col("component_id")).select(row)
    return rows.join(first, row, "left_semi").select(*map(named, docs.columns))


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more; cut
    passages out of the others."""
    own = _name()
    found = decontamination.find_overlaps(_packed(docs, own), jobs.table(spark, tables_dir, "benchmark"))
    return _unpacked(decontamination.remove_overlaps(found, jobs.CONTAMINATED_SHARE), own, docs)


def safe_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    own = _name()
    found = secret_scan.findings_by_path(_packed(docs, own), secret_scan.scan_unseen(docs))
    return _unpacked(found.withColumn("text", secret_scan.redact(F.col("text"), F.col("spans"))), own, docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    encoded = bpe.encode_documents(docs, jobs.vocabulary())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secret scans", safe_documents),
    ("BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored for the next."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
