"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before it kept, and
the folder of input tables.  Its result is written to the shared checkpoint
folder and read back as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_duplicates, language_id, mixture, near_duplicates, packing
from ledgerlens.llm.tables import stored, table
from ledgerlens.plans.storage import new_run_folder


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified with enough certainty."""
    model = language_id.train(docs)
    judged = language_id.identify(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return judged.filter("accepted").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    index = exact_duplicates.DigestIndex(spark, f"{new_run_folder(spark, 'digest_index')}/index")
    return exact_duplicates.keep_first_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixture.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_language),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
