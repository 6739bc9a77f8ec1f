"""Jobs that apply the operators of this subpackage to the stored tables.

Each takes ``(spark, tables_dir)`` and answers for every row of its table. Most give
digests of texts and spans instead of the texts themselves, so that runs can be
compared cheaply; the operators return the real outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm import (
    bpe,
    chat,
    decontamination,
    html_text,
    language,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    vectors,
)
from cyclewise.workspace import table_path

CONTEXT_TOKENS = 2048
CONTAMINATED_SHARE = 0.05


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def packed_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations packed as prefix trees and read back: what was formatted, what is learned."""
    read = chat.read_conversations(chat.pack_conversations(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("loss", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(turns, "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each kind, and where."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.findings_by_path(docs, secret_scan.scan_unseen(docs))
    spans = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secret_scan.RULES
    ]
    return found.select("doc_id", *counts, digest(spans).alias("base_sha256"), spans.alias("spans"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded as token ids and decoded again."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, vocabulary())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        digest(F.col("token_ids")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, table(spark, tables_dir, "benchmark"))
    hit = decontamination.hit_words(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        decontamination.contaminated(CONTAMINATED_SHARE).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's context."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, vocabulary())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones.

    The last third, chosen by a checksum of the document's id, is held out.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language.fit(docs.filter(~F.col("held_out")).drop("held_out"))
    found = language.identify(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "far")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity under models of trusted text, and whether it is kept."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    judged = quality.judge(docs.select("doc_id", "text", "lang"), labels)
    return judged.drop("text")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, tables_dir, "pages")
    found = html_text.extract(pages, html_text.fit(pages)).select("page_id", "url", F.col("main_text").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return vectors.near_vectors(table(spark, tables_dir, "embeddings"), least=0.95)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of one and a half times all words takes, with its
    sources weighing 3, 1 and 2 in turn."""
    docs = table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    weights = mixing.repeating_weights(docs, [3.0, 1.0, 2.0])
    mixed = mixing.mix_sources(sized, weights, size=F.col("size"), share=1.5, most=2.0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("copies", lambda c: c["shard"]).alias("shards"))
