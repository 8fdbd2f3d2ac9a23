"""Corpus jobs over the stored tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import audit, bpe, fingerprints, language, licenses, minhash, packing, pages, quality, repeats, resampling, shards, windows
from keelson.sources.tables import table

def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts and the quality verdict of every document."""
    return quality.document_quality(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: each document's place, length and checksum."""
    return shards.token_file_digests(table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def fingerprints_of_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (in hex) of every document, of an edited copy, and their likeness to it and to the next document."""
    found = fingerprints.fingerprint_neighbours(table(spark, data_dir, "documents"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicate_classes(table(spark, data_dir, "documents"), width=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is never learnt from."""
    docs = table(spark, data_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    predicted = language.identify_language(docs, docs.where(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that occur elsewhere too."""
    return repeats.repeat_digests(table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(table(spark, data_dir, "pages"))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of a quarter that resembles the benchmark texts."""
    return resampling.importance_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes at every step of every filter order, by language."""
    return audit.filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed online into sequences of 2,048 tokens, with a checksum of each piece."""
    packed = windows.pack_online(table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
