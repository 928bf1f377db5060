"""Jobs over the tables of a data folder, each on its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from article_mart.llm.chats import render_chats
from article_mart.llm.copied_text import without_copied_text
from article_mart.llm.hard_negatives import hard_negatives
from article_mart.llm.near_duplicates import near_duplicate_groups
from article_mart.llm.packing import pack_documents
from article_mart.llm.phrases import collocations
from article_mart.llm.pieces import decode_documents, encode_documents
from article_mart.llm.quality import fit_quality, with_quality
from article_mart.llm.repeated_passages import without_repeated_passages
from article_mart.llm.secrets import find_secrets
from article_mart.llm.urls import Rule, judge_urls
from article_mart.llm.vector_duplicates import duplicate_vectors
from article_mart.llm.vector_search import nearest_vectors
from article_mart.sources.tables import read_table

# A document counts as good from this probability on: losing good text costs more than keeping some bad text.
GOOD_FROM = 0.3

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of which at least 85 % of the shingles agree, and say which one of each to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to passages found elsewhere too, and a digest of those it keeps."""
    found = without_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def copied_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses to text of documents with smaller ids, and a digest of those it keeps."""
    found = without_copied_text(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(id: str = "doc_id"):
    """Whether a document's label is left out of learning: a fifth of all, by checksum of the id."""
    return F.crc32(F.col(id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good text, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = with_quality(docs, fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts, a digest of the certain ones and the places of all."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    certain = F.filter("secrets", lambda s: s["kind"] != "bare")
    return find_secrets(docs).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.concat_ws(",", F.transform(certain, place)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("secrets", place)).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of power-of-two length, with a checksum of the tokens of each."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings whose cosine is at least 0.95, and say which one of each group to keep."""
    return duplicate_vectors(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, near ones of another label, but not as near as its own label's nearest."""
    vectors = read_table(spark, folder, "embeddings")
    # A seventh of the labels is off by one, so that wrong neighbours occur for every anchor.
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", label)
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together far more often than by chance."""
    return collocations(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url: by rule where one fits, else as urls under the rules are judged."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as one text for training."""
    return render_chats(read_table(spark, folder, "conversations"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document in subword pieces: the four likeliest ways to cut it, and a digest of the text read back."""
    encoded = encode_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "piece_ids",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("piece_ids").alias("ids_crc32"),
        "score",
        F.col("others.score").alias("other_scores"),
    )
    return decode_documents(encoded).withColumn("text", F.sha2("text", 256)).withColumnRenamed("text", "text_sha256")
