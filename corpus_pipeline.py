"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept, stored as Parquet in the
shared folder. All but the last return documents with their own columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from preciario.llm import mixing, packing, quality, rules, simhash
from preciario.llm import queries as settings
from preciario.session import shared_dir
from preciario.sources.tables import read_table


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on this corpus and its labels, rejects."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def check_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return rules.keep_passing(docs, rules.WEB_TEXT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_each(docs, settings.SHINGLE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target weights."""
    liked = mixing.prefer_rare(docs, "lang", "_liking", settings.RARE_LANGUAGES)
    return mixing.mixed_documents(liked, settings.SOURCE_WEIGHTS, settings.MIX_SHARE, settings.MOST_COPIES, "_liking")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in the training sequences."""
    found = packing.pieces(docs, settings.tokenizer("word_bpe_49k.json"), settings.PACKING_END, settings.SEQUENCE_TOKENS)
    return packing.pack(found, settings.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", check_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
