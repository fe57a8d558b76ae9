"""Jobs over whole tables of a data folder: ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.

Each takes a session and the folder, reads the tables it names and returns one row
per document or page (or per finding).  Tokenizer files are read from the folder in
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from .cross_entropy import score_documents
from .decontamination import find_leaks
from .extraction import extract_main_text
from .fingerprints import fingerprint_groups
from .language import LanguageModel, identify_language
from .quality import base_failed, judge, quality_measures
from .repeated_passages import remove_repeats
from .similar_sets import near_duplicates
from .subwords import encode_subwords
from .token_store import read_token_store, stored_documents, write_token_store
from .url_reputation import filter_urls, url_parts
from .vector_codes import codebooks_digest, compress_vectors
from .whitening import whiten

WORD_BPE = "word_bpe_49k.json"
END_ID = 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_definition(name: str = WORD_BPE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents into a compressed token store and reads it back: place, length and checksum of each."""
    path = f"{new_run_dir(spark, 'tokens')}/store"
    write_token_store(read_table(spark, data_dir, "documents"), tokenizer_definition(), END_ID, path)
    return stored_documents(read_token_store(spark, path), with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = LanguageModel.fit(docs.where(part != 1).select("text", "lang"))
    rows = docs.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "text")
    return identify_language(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    q = F.col("quality")
    measured = quality_measures(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return measured.select("doc_id", *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                           base_failed(q).alias("base_failed"), judge(q).alias("kept"))


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text decoded from them."""
    coded = encode_subwords(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_definition())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on every page's url from rules and host reputation.

    A page shows the document whose id is the first number in its path; the page's outcome is bad if that
    document is labelled as toxic or of low quality.
    """
    pages, labels = read_table(spark, data_dir, "pages").select("page_id", "url"), read_table(spark, data_dir, "labels")
    host, path = url_parts(F.col("url"))
    shown = pages.select(host.alias("host"), F.regexp_extract(path, "/([0-9]+)", 1).try_cast("long").alias("doc_id"))
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    outcomes = shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("host", "bad")
    return filter_urls(pages, "url", URL_RULES, outcomes).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = extract_main_text(pages.withColumn("host", url_parts(F.col("url"))[0]), "host", "html")
    return text.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 90 % equal three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), n=3, percent=90).select("doc_id", "n_shingles", "component_id")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier document has."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and the best matching place."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "start_word", "n_words", "similarity")


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles those labelled as good and not toxic, by two language models."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return score_documents(read_table(spark, data_dir, "documents"), good)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group it forms with those at most three bits away."""
    groups = fingerprint_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first 16 principal components, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with its squared error, the total error of its label and the codebooks' digest."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    path = f"{new_run_dir(spark, 'vector-codes')}/coded"
    coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").write.parquet(path)
    coded = spark.read.parquet(path)
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
