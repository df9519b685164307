"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes the documents that its
predecessor left; ``run`` writes every stage's result to the shared work
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import read_corpus, stored
from plugscope.llm.decontaminate import find_benchmark_passages
from plugscope.llm.mixing import mix_sources
from plugscope.llm.packing import default_vocabulary, pack_documents
from plugscope.llm.quality_rules import judge_documents
from plugscope.llm.simhash import one_per_group


def _beside(docs: DataFrame, *needed: str) -> DataFrame:
    """The documents as one column ``_doc``, next to the columns a judge reads."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), *needed)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_documents(_beside(docs, "text", "lang"), keep=["_doc"])
    return judged.where("kept").select("_doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_benchmark_passages(_beside(docs, "text"), read_corpus(spark, sf_dir, "benchmark"), keep=["_doc"])
    return found.where(F.size("hit_runs") == 0).select("_doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixed order, small sources repeated up to twice."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed sequences of token ids."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
