"""The corpus operators over the stored tables, each with its production settings."""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from preciario.llm import html_text, mixing, packing, quality, rules, simhash, token_counts, token_files, urls, winnowing
from preciario.llm.rows import map_column
from preciario.session import shared_dir
from preciario.sources.tables import read_table

# Sources, in the order of their names, weigh this much in turn; the mix is half as large again as the corpus.
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MOST_COPIES = 2.0
# Within a source, documents in its rare languages are taken more often.
RARE_LANGUAGES = 0.2

SEQUENCE_TOKENS = 2048
PACKING_END, FILE_END = 0, 2
COUNT_LIMIT = 512
SHINGLE_WORDS = 3

URL_RULES = [
    urls.Rule("block", "net"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken into a mix with the given source weights."""
    docs = mixing.prefer_rare(read_table(spark, tables_dir, "documents"), "lang", "liking", RARE_LANGUAGES)
    return mixing.mix(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES, "liking")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.pieces(docs, tokenizer("word_bpe_49k.json"), PACKING_END, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints, and how they tell a half-copied text from the next document."""
    return winnowing.compare_edits(read_table(spark, tables_dir, "documents"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the web text policy keeps it."""
    ledger = rules.build_ledger(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return ledger.withColumns({"base_failed": ~rules.passes(rules.BASE), "kept": rules.passes(rules.BASE) & rules.passes(rules.WEB_TEXT)})


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by the allow and block list."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, keep=["page_id"])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a classifier that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score(docs, quality.train(docs, read_table(spark, tables_dir, "labels")), ["doc_id"])
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files into a new shared folder, and check each document's ids as read back."""
    folder = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer("word_bpe_49k.json"), FILE_END)
    stored = token_files.read_token_files(spark, folder)
    return map_column(stored, "ids", "n_tokens long, ids_crc32 long", lambda ids: [[len(x) // 4 for x in ids], [zlib.crc32(x) for x in ids]], ["doc_id", "start"])


def token_counts_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds a context of ``COUNT_LIMIT``."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > COUNT_LIMIT)
