"""The operators with production settings, each over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import alignment, cleaning, fingerprint, lengths, mixing, neardup, packing, pieces, repeats, toxicity, urls, warc
from shelfwise.plans.storage import new_run_folder

#: Hosts whose addresses may or may not be used; longer entries win.
URL_RULES = [
    urls.rule("allow", "org/"),
    urls.rule("block", "example.org/es/"),
    urls.rule("block", "example.org/en/1"),
    urls.rule("allow", "com/fr/"),
    urls.rule("block", "com/de/"),
]
#: The open crawl; all other sources are collections chosen by hand.
CRAWL_SOURCES = ["src0"]
#: Shares between domains and, in a domain, between languages; what is not listed weighs 1.
MIX_WEIGHTS = {
    "crawl": 1.0,
    "collections": 3.0,
    "crawl/en": 3.0,
    "collections/en": 3.0,
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixture(docs: DataFrame) -> DataFrame:
    """Documents mixed to the target weights of their domain, language and source."""
    domain = F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").otherwise("collections")
    return mixing.mix(docs, tokenizer_file(), [domain, F.col("lang"), F.col("source")], MIX_WEIGHTS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packed_pieces(table(spark, folder, "documents"), tokenizer_file())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur before."""
    result = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return result.select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that make up the mixture; those taken again have a higher epoch."""
    return mixture(table(spark, folder, "documents")).select("doc_id", "lang", "source", "epoch")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return urls.filter_urls(table(spark, folder, "pages"), URL_RULES)


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens for every context limit, per language."""
    return lengths.length_histogram(table(spark, folder, "documents"), tokenizer_file(), ["lang"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.judge_quality(table(spark, folder, "documents")).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back from them."""
    archives = new_run_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return neardup.link_near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprint.fingerprints(table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's SentencePiece ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    decoded = pieces.decode_ids(pieces.encode_texts(docs, piece_model()).drop("text"), piece_model())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the two vocabularies line up in each document, with a digest of the groups."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align_tokenizers(docs, tokenizer_file(), piece_model())
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
