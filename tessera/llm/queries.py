"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_layer
from . import byte_bpe, collocations, embedding_dedup, jaccard_join, main_text, merkle_manifest, mixing, neural_lm, quality, secrets, token_files, url_reputation
from . import toxicity as toxic


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again."""
    return byte_bpe.token_digests(read_layer(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxic.toxicity_report(read_layer(spark, data_dir, "documents"), read_layer(spark, data_dir, "labels"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents' sources with weights 1, 2 and 3."""
    return mixing.mixture_report(read_layer(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in every document."""
    return secrets.secret_report(read_layer(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its lines."""
    return quality.quality_report(read_layer(spark, data_dir, "documents"))


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a neural language model learnt from the others."""
    return neural_lm.language_model_scores(read_layer(spark, data_dir, "documents"))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles overlap by 90 %."""
    return jaccard_join.similar_documents(read_layer(spark, data_dir, "documents"), words=3, percent=90)


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to Arrow stream files and read them back."""
    return token_files.token_file_round_trip(read_layer(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that are linked by a cosine of 0.9 or more."""
    return embedding_dedup.linked_vectors(read_layer(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_text.extract_main_text(read_layer(spark, data_dir, "pages"))


#: Verdicts that are settled by hand: a host with all below it, and the start of the path.
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url: by the rules, else by its host's reputation."""
    pages = read_layer(spark, data_dir, "pages", ["page_id", "url"])
    return url_reputation.judged_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "risk", "risk_bound")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, held against a copy in which every seventh id's length is off by one."""
    docs = read_layer(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    off = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0).cast("long")
    found = {"n_chars": F.col("n_chars").cast("long") + F.coalesce(off, F.lit(0))}
    return merkle_manifest.merkle_manifest(docs, docs.columns, key="doc_id", group="lang", found=found)


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language of the documents."""
    return collocations.collocations(read_layer(spark, data_dir, "documents", ["lang", "text"]))
