"""Named queries that each run one operator with production settings on a full table in a data directory."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalake.llm import bpe
from pedalake.llm.embedding_dedup import near_duplicate_vectors
from pedalake.llm.jaccard import near_duplicate_groups
from pedalake.llm.mixing import MixRecipe, plan_mix
from pedalake.llm.multi_index import nearest_neighbours
from pedalake.llm.quality import fit_log_ratios, resample
from pedalake.llm.sharding import assign_shards
from pedalake.llm.surrogates import replace_personal_data
from pedalake.llm.tables import read_table
from pedalake.llm.toxicity import fit_toxicity_model
from pedalake.llm.vocabulary import Vocabulary

SURROGATE_KEY_SETTING = "spark.pedalake.surrogates.secret"
TOXIC_FROM_SCORE = 0.3


def _alternating_weights(sources: Sequence) -> list[int]:
    return list(islice(cycle([3, 1, 2]), len(sources)))


TRAINING_MIX = MixRecipe(_alternating_weights, volume=1.5, max_epochs=2)


def surrogate_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key. The default is public, so set your own before processing real PII."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public key for sample data")


def sample_like_good_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample ``documents``, using those labelled as high quality as the target distribution."""
    return resample(documents, fit_log_ratios(documents, labels.where("quality = 1")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine threshold of 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.98)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), 20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids").cast("binary"), F.lit(b"[]")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("token_ids", vocabulary, spark), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix and the shards of its copies."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX).withColumn(
        "shards", F.col("copies.shard")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size.

    ``grown_shard`` is always null because adding a shard moves every boundary.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), 8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it passes the quality filter."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return sample_like_good_labels(documents, labels).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the texts and labels of a 25% holdout set from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    prior = train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity_model(
        documents.where(~is_held_out), train_labels.where("toxic = 1"), prior
    )
    predicted = (F.col("score") >= TOXIC_FROM_SCORE).cast("int")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = replace_personal_data(documents, surrogate_key(spark))
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        "entities",
    )
