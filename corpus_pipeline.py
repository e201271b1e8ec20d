"""From raw documents to packed training sequences.

Each stage takes the documents the one before it kept, and its result is
written and read again, so a lost executor costs at most the stage at hand.

    python corpus_pipeline.py <folder of tables> <folder for the sequences>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.llm.contamination import find_contamination
from clinarc.llm.near_copies import group_near_copies
from clinarc.llm.packing import pack_sequences
from clinarc.llm.substrings import remove_repeats
from clinarc.llm.toxicity import fit_toxicity, score_toxicity
from clinarc.session import build_session, new_run_folder, prepare


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with the hash by which the operators name a row."""
    return docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    prepare(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, docs.columns).where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest id; repeated rows count as copies."""
    first = group_near_copies(docs, shingle=4, max_bits=4).where("first").select(F.col("key").alias("_row_key"))
    return _keyed(docs).join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occurred before; one may end up empty."""
    return remove_repeats(docs, window=20).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=13, one_in=20)
    path = new_run_folder(spark, "contaminated")  # stored, so that the join knows how few they are
    found.where("contaminated").select(F.col("key").alias("_row_key")).write.parquet(path)
    return _keyed(docs).join(spark.read.schema("_row_key long").parquet(path), "_row_key", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 2048."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_folder(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
