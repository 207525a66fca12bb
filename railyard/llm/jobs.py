"""The corpus jobs: each takes (spark, tables), the folder that holds the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import alignment, archives, byte_pairs, contamination, fingerprints, language, packing, repeats, similarity, token_tables, toxicity, urls
from railyard.executors import share_library
from railyard.llm.learning import held_out
from railyard.llm.tokens import tokenizer_file
from railyard.session import work_dir


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{tables}/documents.parquet")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each part of each document lies in the training sequences of 2,048 ids."""
    pieces = packing.pack(_documents(spark, tables), tokenizer_file(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token table of the documents, then read back each one's place, length and checksum."""
    path = work_dir(spark, "token-table")
    token_tables.write_token_table(_documents(spark, tables), path, tokenizer_file(), end_id=2)
    return token_tables.token_checksums(token_tables.read_token_table(spark, path))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contamination.contained_items(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def edit_resistance(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of a half edited copy, and how alike they are."""
    rows = fingerprints.half_edited(_documents(spark, tables))
    own, edited, following = F.col("fingerprint"), F.col("edited_fingerprint"), F.col("next_fingerprint")
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprints.as_text(own).alias("fingerprint"), fingerprints.as_text(edited).alias("edited_fingerprint"),
                       fingerprints.likeness(own, edited).alias("near_edited"), fingerprints.likeness(own, following).alias("near_next"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    # A row is known by its place in the files, so the texts need not be stored again with a key.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key")
    return similarity.similar_documents(_documents(spark, tables).select("doc_id", "text", place), words=3, percent=90, row_key="row_key")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out labels."""
    docs, labels = _documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = _documents(spark, tables)
    model = language.learn(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of the documents that stand in an earlier document, or earlier in the same one."""
    return repeats.repeated_passages(_documents(spark, tables))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pages as WARC archives, then list the records that the archives hold."""
    share_library(spark)
    folder = work_dir(spark, "archives")
    archives.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return archives.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


URL_RULES = [urls.Rule("allow", "org/"), urls.Rule("block", "example.org/es/"), urls.Rule("block", "example.org/en/1"),
             urls.Rule("allow", "com/fr/"), urls.Rule("block", "com/de/")]


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be used, by URL_RULES and by what its host's other pages were judged."""
    return urls.judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES)


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again; checksums of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode(byte_pairs.encode(_documents(spark, tables), ranks), ranks)
    return rows.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, and how usual each link is."""
    return alignment.align(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
