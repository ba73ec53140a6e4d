"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory. All but the last preserve the columns of ``docs``. To run the pipeline as a job, submit this file with a
corpus directory and an output directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.llm.jaccard_join import drop_near_duplicates
from weirflow.llm.mixing import mix_sources
from weirflow.llm.packing import pack
from weirflow.llm.pii import mask_personal_data, train_tagger
from weirflow.llm.pii_examples import generate_examples
from weirflow.llm.plans import read_corpus_table
from weirflow.llm.tokens import Tokenization
from weirflow.llm.toxicity import drop_toxic, train_toxicity
from weirflow.session import build_session
from weirflow.storage import HadoopFileSystem, create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and secrets with placeholders, and recompute ``n_chars`` if present."""
    masked_df = mask_personal_data(docs, train_tagger(generate_examples(spark)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice appears as two identical rows."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that each reflect the source mix.

    Return the segments of each sequence with their token IDs and a checksum of those IDs.
    """
    return pack(docs, Tokenization.of_words()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's output.

    Each stage writes Parquet under ``output_dir`` (shared scratch space by default), which the next stage reads.
    Rerunning with the same ``output_dir`` resumes an interrupted run after its last completed stage.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir)
    fs = HadoopFileSystem(spark)
    for name, stage in STAGES:
        stage_path = f"{output_dir}/{name}"
        if not fs.exists(stage_path):
            temp_path = fs.new_folder(output_dir, "_attempt").path
            stage(spark, docs, sf_dir).write.parquet(
                temp_path, mode="append", compression="zstd"
            )
            fs.rename(temp_path, stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets one Parquet table per stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus, arguments.output)
