"""Replaces personal data by keyed stand-ins of the same kind and form. Built-in functions only."""

import hmac
from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalake.llm.entities import (
    GIVEN_NAMES,
    ENTITY_KINDS,
    TITLES,
    WORD_END,
    WORD_START,
    Kind,
)
from pedalake.llm.expressions import let
from pedalake.llm.tables import broadcast_if_small
from pedalake.operators.joins import union_all
from pedalake.session import materialize, materialize_with_metrics

NameLists = Mapping[Hashable, Sequence[str]]

_FORMAT_PRESERVING_ATTEMPTS = 5
_MAX_ATTEMPTS = 40
# Every fixed pattern needs one of these in the text, and looking for them is much cheaper.
_PII_PREFILTER_PATTERN = r"[\d@=:_]|A[KS]IA"
_CAPITALISED_WORD_PATTERN = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,30}"


def replace_personal_data(
    documents: DataFrame, key: str, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """``documents`` with stand-ins in ``text``, and a column ``entities`` that lists their kinds and texts in order.

    Across the whole input, all mentions of an entity get one stand-in, however each is spaced or capitalised, and
    different entities get different ones. No stand-in is a real value found anywhere, except that given names are
    swapped within their list in ``given_names``. A person is known by a title or a listed given name before a family
    name, and is then also replaced where the same document uses either name alone.

    The same ``key`` gives the same stand-ins in other runs, but for those that had to be redrawn after a collision.
    Texts without personal data, null and empty ones included, are unchanged and have no entities. Rows aren't matched
    by id, so repeated rows stay repeated. Texts are searched in full, however long. A column named ``entities`` is
    replaced and all others are kept. An empty table gives no rows.
    """
    mentions = find_mentions(documents, given_names)
    table = surrogate_table(mentions, key, given_names)
    rendered = _map_entity_kind(
        lambda kind: kind.render(F.col("mention"), F.col("surrogate")),
        F.col("surrogate"),
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("place", F.struct("kind", "surrogate").alias("entity")))
    )
    replacements = mentions.join(table, ["kind", "identity"]).withColumn(
        "surrogate", rendered
    )
    per_text = replacements.groupBy("digest").agg(in_order["entity"].alias("entities"))
    per_text = broadcast_if_small(
        per_text, payload_bytes=2 * F.octet_length(F.to_json("entities"))
    )

    text = F.col("document.text")
    between = F.split(
        text, _build_entity_pattern(_extract_person_names(text, given_names))
    )
    pieces = F.zip_with(
        between,
        "entities",
        lambda gap, entity: F.concat_ws("", gap, entity["surrogate"]),
    )
    rewritten = F.when(F.col("entities").isNull(), text).otherwise(
        F.array_join(pieces, "")
    )
    keyed = documents.select(
        _text_digest().alias("digest"),
        F.struct("*").dropFields("entities").alias("document"),
    )
    document = F.col("document").withField("text", rewritten)
    replaced = keyed.join(per_text, "digest", "left").withColumn("document", document)
    return replaced.select(
        "document.*", F.coalesce("entities", F.array()).alias("entities")
    )


def find_mentions(
    documents: DataFrame, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """One row per distinct text and mention in it: digest, place (from 0), mention, kind and identity."""
    text = F.col("text")

    def mentions_with(names: Column) -> Column:
        def described(mention: Column, place: Column) -> Column:
            name_kind = F.when(
                mention.isin(_flatten_names(given_names)), "given_name"
            ).otherwise("family_name")
            fitting = [
                F.when(mention.rlike(f"^(?:{kind.pattern})$"), name)
                for name, kind in ENTITY_KINDS.items()
            ]
            kind = F.coalesce(
                F.when(F.array_contains(names, mention), name_kind),
                *fitting,
                F.lit("secret"),
            )
            return F.struct(
                place.alias("place"), mention.alias("mention"), kind.alias("kind")
            )

        found = F.transform(
            F.regexp_extract_all(text, _build_entity_pattern(names), 0), described
        )
        return F.when((F.size(names) > 0) | text.rlike(_PII_PREFILTER_PATTERN), found)

    texts = documents.select(_text_digest().alias("digest"), "text")
    mentions = texts.select(
        "digest", F.inline(let(_extract_person_names(text, given_names), mentions_with))
    ).distinct()
    identity = _map_entity_kind(
        lambda kind: kind.identify(F.col("mention")), F.col("mention")
    )
    return materialize(mentions.withColumn("identity", identity))


def surrogate_table(
    mentions: DataFrame, key: str, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """One row per entity: kind, identity and surrogate. Whoever has this table or the key can undo the replacement.

    Every entity draws a stand-in from a keyed hash. The draw fails if it is a real value, is taken, or is also drawn
    by a smaller entity, and the entity then draws again. After several failures its format is stretched.
    """
    entities = materialize(mentions.select("kind", "identity").distinct())
    is_given = F.col("kind") == "given_name"
    swaps = F.create_map(
        *[
            F.lit(name)
            for pair in _build_name_mapping(given_names, key).items()
            for name in pair
        ]
    )
    settled = [
        entities.where(is_given).withColumn("surrogate", swaps[F.col("identity")])
    ]
    real = entities.withColumn("surrogate", F.col("identity"))

    waiting = entities.where(~is_given)
    for attempt in range(_MAX_ATTEMPTS):
        drawn = _resolve_collisions(
            _generate_candidates(waiting, key, attempt), union_all([real, *settled])
        )
        drawn, seen = materialize_with_metrics(
            drawn, failed=F.count_if(~F.col("accepted"))
        )
        settled.append(drawn.where("accepted").drop("accepted"))
        if not seen["failed"]:
            return union_all(settled)
        waiting = drawn.where("NOT accepted").select("kind", "identity")
    raise RuntimeError(
        "The input holds so many values of one kind that too few are left to stand in for them."
    )


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    secret = hmac.digest(key.encode(), f"attempt {attempt}".encode(), "sha256").hex()
    stretch = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)

    def invented(seed: Column) -> Column:
        return _map_entity_kind(
            lambda kind: kind.invent(F.col("identity"), seed, stretch), F.lit(None)
        )

    seed = F.sha2(F.concat_ws(":", F.lit(secret), "kind", "identity"), 256)
    return entities.withColumn("surrogate", let(seed, invented))


def _resolve_collisions(drawn: DataFrame, taken: DataFrame) -> DataFrame:
    """Mark the draws that are ``accepted``. They are hashes, so only a few ever meet in a window."""
    claims = drawn.unionByName(
        taken.select("kind", "surrogate"), allowMissingColumns=True
    )
    accepted = F.expr(
        "row_number() OVER (PARTITION BY kind, surrogate ORDER BY identity NULLS FIRST) = 1"
    )
    return claims.withColumn("accepted", accepted).where("identity IS NOT NULL")


def _build_name_mapping(given_names: NameLists, key: str) -> dict[str, str]:
    """Each name stands in for the one before it in a keyed order of its list, so no two collide and none stays."""
    if len(set(_flatten_names(given_names))) < len(_flatten_names(given_names)) or any(
        len(names) < 2 for names in given_names.values()
    ):
        raise ValueError(
            "Each list needs two or more given names, and a name may be in only one list."
        )
    swaps = {}
    for names in given_names.values():
        ring = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        swaps |= zip(ring, ring[1:] + ring[:1])
    return swaps


def _extract_person_names(text: Column, given_names: NameLists) -> Column:
    """The distinct given and family names of the persons whom ``text`` introduces."""
    titled = rf"(?:{'|'.join(TITLES)})\.? (?:{_CAPITALISED_WORD_PATTERN} )?"
    known = (
        rf"({'|'.join(_flatten_names(given_names))}) (?:\p{{Lu}}\. )?(?!\1{WORD_END})"
    )
    person = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){WORD_START}(?:{titled}|{known}){_CAPITALISED_WORD_PATTERN}(?:-{_CAPITALISED_WORD_PATTERN})?"
    persons = F.array_join(F.regexp_extract_all(text, F.lit(person + WORD_END), 0), " ")
    return F.array_except(
        F.regexp_extract_all(persons, F.lit(_CAPITALISED_WORD_PATTERN), 0),
        F.lit(TITLES),
    )


def _build_entity_pattern(names: Column) -> Column:
    fixed = "|".join(kind.pattern for kind in ENTITY_KINDS.values())
    return F.concat(
        F.concat_ws("|", F.lit(f"{WORD_START}(?:{fixed}"), names), F.lit(f"){WORD_END}")
    )


def _map_entity_kind(value: Callable[[Kind], Column], otherwise: Column) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("kind") == name, value(kind))
            for name, kind in ENTITY_KINDS.items()
        ],
        otherwise,
    )


def _flatten_names(given_names: NameLists) -> list[str]:
    return [name for names in given_names.values() for name in names]


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))
