"""Pseudonymise personal data with format-preserving surrogates, using built-in Spark functions."""

from __future__ import annotations

import hmac
import unicodedata
from collections import defaultdict
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogauge.functions import let
from metrogauge.llm.columns import nest_columns, unnest_columns
from metrogauge.llm.entities import (
    ENTITY_KINDS,
    dispatch_by_kind,
    classify_mentions,
    split_at_mentions,
    may_contain_entity,
)
from metrogauge.llm.lookalikes import KeyedRandom, first_match, interleave
from metrogauge.llm.names import NameDetector
from metrogauge.operators.ordering import first_per_key
from metrogauge.operators.sizes import size_of
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import stage_to_parquet

SECRET_CONFIG_KEY = "spark.metrogauge.surrogateSecret"

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_RETRIES_PER_ROUND = 8


def _build_name_permutation(detector: NameDetector, key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the known names within each gender and script.

    A large corpus contains every common given name, leaving no unused names for surrogates. A
    cyclic permutation keeps the mapping one-to-one and never maps a name to itself.
    """
    genders = {name.lower(): "masculine" for name in detector.masculine}
    genders |= {name.lower(): "feminine" for name in detector.feminine}
    cycles = defaultdict(list)
    for name in sorted(
        genders,
        key=lambda given_name: hmac.digest(key.encode(), given_name.encode(), "sha256"),
    ):
        cycles[genders[name], unicodedata.name(name[0]).split()[0]].append(name)
    pairs = (
        zip(cycle, cycle[1:] + cycle[:1]) for cycle in cycles.values() if len(cycle) > 1
    )
    return dict(chain.from_iterable(pairs))


def _generate_surrogate(key: str, permutes: bool) -> Column:
    """Generate a surrogate for ``value``, for entity kinds with the given ``permutes`` flag."""
    rng = KeyedRandom(key, F.col("attempt"))
    return first_match(
        (F.col("kind") == name, kind.invent(F.col("value"), rng))
        for name, kind in ENTITY_KINDS.items()
        if kind.permutes == permutes
    )


def assign_surrogates(
    entities: DataFrame, key: str, detector: NameDetector
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``) pair.

    A generated candidate is rejected if it matches a real value in the corpus or is already
    assigned. If entities pick the same candidate, the smallest entity key gets it. Only unassigned
    entities retry. Formats with too few available values are progressively relaxed, so the loop
    terminates with every entity assigned.
    """
    name_mapping = _build_name_permutation(detector, key)
    source_names, target_names = (
        F.lit(list(names)).cast("array<string>")
        for names in (name_mapping, name_mapping.values())
    )
    mapped_name = F.try_element_at(
        F.map_from_arrays(source_names, target_names), F.col("value")
    )
    name_surrogate = F.when(
        F.col("kind").isin("feminine_name", "masculine_name"), mapped_name
    )
    permuted = _generate_surrogate(key, permutes=True)
    generated = _generate_surrogate(key, permutes=False)
    entities = stage_to_parquet(
        entities.withColumn("surrogate", F.coalesce(name_surrogate, permuted))
    )
    assigned = entities.filter("surrogate is not null")
    pending, attempts = entities.filter("surrogate is null").select(
        *_ENTITY_KEY_COLUMNS
    ), [0]
    while True:
        entity_attempts = pending.withColumn("attempt", F.explode(F.lit(attempts)))
        candidates = stage_to_parquet(
            entity_attempts.withColumn("surrogate", generated)
        )
        used_values = assigned.select("surrogate").union(entities.select("value"))
        collisions = skew_safe_join(used_values, candidates, "surrogate", "left_semi")
        unreserved = candidates.filter(
            ~F.array_contains(source_names, F.col("surrogate"))
        )
        first_candidates = first_per_key(
            unreserved.join(collisions, "surrogate", "left_anti"),
            _ENTITY_KEY_COLUMNS,
            ["attempt"],
            ["surrogate"],
        )
        accepted = stage_to_parquet(
            first_per_key(first_candidates, ["surrogate"], _ENTITY_KEY_COLUMNS, [])
        )
        assigned = assigned.unionByName(accepted)
        if size_of(accepted).rows * len(attempts) == size_of(candidates).rows:
            return assigned
        attempted_entities = candidates.filter(F.col("attempt") == attempts[0]).select(
            *_ENTITY_KEY_COLUMNS
        )
        pending = attempted_entities.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti")
        attempts = [attempts[-1] + retry for retry in range(1, _RETRIES_PER_ROUND + 1)]


def _derive_key(candidate_docs: DataFrame) -> str:
    checksums = (F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in (1, 2))
    text = F.concat_ws("", "gaps", "found")
    digests = candidate_docs.select(F.sha2(text, 256).alias("digest")).distinct()
    return str(tuple(digests.agg(*checksums).first()))


def _apply_edits(mentions: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``mentions`` by position. Sorting avoids a linear search per mention."""

    def make_entry(position: Column, is_edit: bool, text: Column) -> Column:
        return F.struct(
            position.alias("place"), F.lit(is_edit).alias("edit"), text.alias("text")
        )

    def keep_last_per_position(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~F.get(entries, i + 1).place.eqNullSafe(entry.place),
        )

    originals = F.transform(
        mentions, lambda mention, position: make_entry(position, False, mention)
    )
    replacements = F.transform(
        edits, lambda edit: make_entry(edit.place, True, edit.written)
    )
    return F.coalesce(
        let(F.sort_array(F.concat(originals, replacements)), keep_last_per_position)[
            "text"
        ],
        mentions,
    )


def replace_personal_data(
    documents: DataFrame,
    key: str | None = None,
    *,
    detector: NameDetector = NameDetector(),
    text_column: str = "text",
) -> DataFrame:
    """Replace personal data throughout each text and add ``entity_kinds`` in mention order.

    Each entity maps to one unique surrogate across the corpus, regardless of spacing or case.
    Surrogates preserve gender, script, format and check digit validity. Only texts that may contain
    an entity are staged and shuffled. The rest, including null and empty texts, are scanned a
    second time and returned unchanged.

    All rows are returned, duplicates are rewritten identically, and empty input gives empty output.
    Other columns pass through, including nulls, but an existing ``entity_kinds`` is overwritten.

    Args:
        key: Secret that determines the surrogates. Corpora with the same key get the same
            surrogates, except where a collision had to be resolved. Values derived from it appear
            in query plans, so treat event logs and the checkpoint directory as being as sensitive
            as the corpus. Defaults to the ``spark.metrogauge.surrogateSecret`` setting, falling
            back to a digest of the original texts, which changes whenever one of them does.
    """
    text = F.col(text_column)
    is_candidate = may_contain_entity(text, detector)
    row_id = F.monotonically_increasing_id()
    split_docs = nest_columns(
        documents.filter(is_candidate), number=row_id, **split_at_mentions(text)
    )
    candidate_docs = stage_to_parquet(
        split_docs.withColumn("row", F.col("row").withField(text_column, F.lit("")))
    )
    classified = stage_to_parquet(
        classify_mentions(candidate_docs, detector), measured=False
    )
    name_mentions = detector.name_mentions(
        classified.filter("kind is null"), documents.select(text)
    )
    mentions = stage_to_parquet(
        classified.filter("kind is not null").drop("setting").unionByName(name_mentions)
    )

    key = (
        key
        or documents.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
        or _derive_key(candidate_docs)
    )
    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEY_COLUMNS).distinct(), key, detector
    )
    replacement = dispatch_by_kind(
        F.col("kind"), lambda kind: kind.render(F.col("mention"), F.col("surrogate"))
    )
    edits = (
        skew_safe_join(mentions, surrogates, _ENTITY_KEY_COLUMNS)
        .select(
            "number",
            F.struct("place", "kind", replacement.alias("written")).alias("edit"),
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
    )
    rewritten_docs = unnest_columns(
        candidate_docs.join(edits.hint("shuffle_hash"), "number", "left"),
        **{
            text_column: interleave(
                F.col("gaps"), _apply_edits(F.col("found"), F.col("edits"))
            )
        },
        entity_kinds=F.coalesce("edits.kind", F.array()),
    )
    unchanged_docs = documents.filter(~is_candidate).withColumn(
        "entity_kinds", F.array()
    )
    return rewritten_docs.union(unchanged_docs)
