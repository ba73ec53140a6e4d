"""Plans that run each corpus operator on a full table from a data directory and return a compact report.

Each plan takes ``(spark, data_dir)``. Plans that train a model select a holdout set by a checksum of the document ID
and flag those rows, so the model can be evaluated on unseen documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.llm.embedding_dedup import find_near_duplicate_vectors
from weirflow.llm.jaccard_join import find_near_duplicate_groups
from weirflow.llm.language_id import identify_languages, train_language_id_model
from weirflow.llm.language_model import score_documents, train_language_model
from weirflow.llm.mixing import plan_mix
from weirflow.llm.packing import pack
from weirflow.llm.pii import find_personal_data, train_tagger
from weirflow.llm.pii_examples import generate_examples
from weirflow.llm.pii_patterns import PATTERN_KINDS
from weirflow.llm.quality import judge_quality, build_language_references
from weirflow.llm.repeats import remove_repeats
from weirflow.llm.tokens import Tokenization
from weirflow.llm.toxicity import score_toxicity, train_toxicity
from weirflow.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one in 50-byte substrings, and hash the remaining text."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, using a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences stratified by source, and return the position of each chunk."""
    chunks = pack(
        read_corpus_table(spark, data_dir), Tokenization.of_words(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under recurrent and unigram models trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document word, symbol and repeat counts, distances from the language reference, and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    return judge_quality(docs, build_language_references(docs)).drop("text", "lang")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of 80% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document, with source weights cycling 5, 2, 1 and a target of 150% of the corpus."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir))
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled,
        "source",
        "copies",
        "quality_weight",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a hash of the regex PII matches, plus a list of all detected spans."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs, train_tagger(generate_examples(spark))).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(F.col("pattern_spans")), 256).alias("base_sha256"),
        format_spans(F.concat("pattern_spans", "tagged_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(4, 2)
    model = train_language_id_model(docs.filter(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


PLANS = {
    plan.__name__: plan
    for plan in (
        repeated_passages,
        near_duplicate_embeddings,
        packed_pieces,
        document_likelihoods,
        document_quality,
        near_duplicate_documents,
        toxicity_scores,
        source_mix,
        personal_data_spans,
        document_languages,
    )
}


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate matching the documents in the given fold. Documents with a null ID belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
