"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.errors import PySparkException

from pedalake.llm import bpe, queries
from pedalake.llm.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = vocabulary.ranks()
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(2)
    alphabet = "aaabeht  \n\t\r'sll.!=-019é日本語ß  \x1c\x85́\U0001f6b2"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        char * count for char in "a =é" for count in (2, 3, 7, 47, 48, 49, 50, 1001)
    ]
    texts += ["".join(rng.choices("abeht", k=600)), "ab" * 5000]
    texts += ["<|endoftext|>", "it's I'LL  we've \n\n x", None, ""]
    texts += [
        "\n".join(token.decode(errors="ignore") for token in vocabulary.pieces[::7])
    ]
    df = with_conflicting_columns(documents(spark, enumerate(texts)))

    encoded = bpe.encode(
        df, vocabulary, keep=["doc_id", "kept"], common_words=50, block_words=500
    )
    actual = encoded.withColumn(
        "decoded", bpe.decode("token_ids", vocabulary)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, "mine", expected_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_round_trip_query_handles_edge_case_rows(
    spark, odd_documents, expected_ids, tmp_path
):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            hash_text(",".join(map(str, ids))),
            hash_text(text or ""),
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    actual = queries.bpe_round_trip(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_encode_returns_no_rows_for_empty_input(no_documents, vocabulary):
    assert bpe.encode(no_documents, vocabulary).collect() == []


def test_query_plan_does_not_inline_vocabulary(spark, vocabulary, capsys):
    encoded = bpe.encode(documents(spark, [(1, "one two one")]), vocabulary)
    encoded.select(bpe.decode("token_ids", vocabulary)).explain("extended")
    assert len(capsys.readouterr().out) < 100_000


def test_vocabularies_and_sessions_are_isolated(spark, vocabulary, expected_ids):
    byte_vocabulary = Vocabulary(tuple(bytes([value]) for value in range(256)))
    other_session = spark.newSession()
    df = other_session.sql("SELECT 1 AS session, 'the end' AS text")
    bpe_encoded, byte_encoded = (
        bpe.encode(df, vocab, keep=["session"])
        for vocab in (vocabulary, byte_vocabulary)
    )
    assert bpe_encoded.first().token_ids == expected_ids("the end")
    assert byte_encoded.first().token_ids == list(b"the end")
    assert (
        byte_encoded.select(
            bpe.decode("token_ids", byte_vocabulary, other_session)
        ).first()[0]
        == b"the end"
    )


def test_decode_raises_on_unknown_token_id(spark, vocabulary):
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        spark.sql("SELECT array(1, 60000) AS ids").select(
            bpe.decode("ids", vocabulary)
        ).collect()


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary((b"a", b"b"))
