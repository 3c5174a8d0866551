"""Small synthetic corpora for tests."""

import random

from pedalake.session import create_report_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id size content row_key document digest rest kept entities shard slot epoch score count _range".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra to be".split()

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(
        generate_word() + "." * (i % 9 == 8) if i % 9 else generate_word().title()
        for i in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a documents DataFrame with three partitions from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (doc_id, text, None, (source or ["web"])[0], text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_report_df(spark, records, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS {name}" for name in CONFLICTING_COLUMNS])


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\n", "web"),
    (None, generate_text(1, 30), "web"),
    (None, generate_text(2, 30), None),
    (-4, generate_text(3, 40), "books"),
    (-4, generate_text(3, 40), "books"),
    (5, generate_text(3, 40), "books"),
    (2**62, generate_text(4, 150_000), "books"),
    (7, "één 日本語 \U0001f6b2 a b\x00", "zine"),
]
