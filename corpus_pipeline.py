"""Turns raw documents into a tokenised training corpus.

Each stage takes a session, the output of the previous stage, and the data directory. All but the last preserve the
columns of ``documents``, including any extra ones. Empty input gives empty output. Texts are not truncated.

Null and blank texts are dropped by the quality filter, or otherwise by mixing; the other stages pass them through.
Deduplication keeps one row from each set of identical rows or rows that share an id. Rows with a null id are never
treated as duplicates. A null source is treated as a separate source, and nulls in other columns have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.llm import bpe
from pedalake.llm.jaccard import drop_near_duplicates
from pedalake.llm.mixing import mix_sources
from pedalake.llm.quality import filter_sampled
from pedalake.llm.queries import TRAINING_MIX, sample_like_good_labels, surrogate_key
from pedalake.llm.surrogates import replace_personal_data
from pedalake.llm.tables import read_table
from pedalake.llm.vocabulary import Vocabulary
from pedalake.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    return filter_sampled(
        docs, sample_like_good_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets with surrogate values."""
    replaced = replace_personal_data(_pack_extra_columns(docs), surrogate_key(spark))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
            F.col("rest.n_chars")
        )
        replaced = replaced.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(replaced, docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, in shuffled shards. Upsampled documents appear as duplicate rows."""
    return _unpack_extra_columns(
        mix_sources(_pack_extra_columns(docs), TRAINING_MIX), docs.columns
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and flag in ``decodes_to_text`` whether its token ids decode to the original text."""
    vocabulary = Vocabulary.load()
    hashed = docs.select(
        "doc_id",
        "source",
        "text",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
    )
    return bpe.encode(hashed, vocabulary, keep=["doc_id", "source", "digest"]).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (
            F.sha2(bpe.decode("token_ids", vocabulary, spark), 256) == F.col("digest")
        ).alias("decodes_to_text"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", pseudonymise),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into a struct to avoid name collisions with columns that an operator adds."""
    return docs.select(
        "doc_id", "source", "text", F.struct("*").dropFields("text").alias("rest")
    )


def _unpack_extra_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *[
            F.col("text") if name == "text" else F.col("rest")[name].alias(name)
            for name in columns
        ]
    )
