"""Unsupervised entity resolution: identify user ids that belong to the same person.

Two accounts form a plausible pair if they agree on three of four fields: first name, last name,
birth date and any evidence item. Each such pair gets a comparison vector. A Fellegi-Sunter-style
mixture model then estimates each field's agreement probability for four classes: same person,
twins, other relatives and strangers. The distinction matters because members of a household share
an address and often a card, but must not be merged.

Only the fitted model decides which accounts are merged. Blocking keys are derived from the patterns
it accepts, so the matches are the same as if all pairs had been scored.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_integer
from tallyhouse.functions.text import normalize_text
from tallyhouse.functions.times import parse_date
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators.graph import (
    connected_components,
    build_spanning_edges,
    canonicalize_edges,
)
from tallyhouse.operators.joins import salted_join, skew_join
from tallyhouse.operators.sets import union_all
from tallyhouse.operators.similarity import (
    MAX_EDITS,
    find_similar_id_pairs,
    find_similar_text_pairs,
)
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.session import (
    run_in_parallel,
    materialize,
    release,
    get_shuffle_partitions,
)
from tallyhouse.sources.raw import loaded_at, read_raw_tables
from tallyhouse.sources.warehouse import Warehouse

IDENTITY = "identity"

RECORD_COLUMNS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "email",
    "phone_number",
    "social_insurance_number",
    "address",
)

# Prior agreement probabilities per field for the same person, twins, other relatives and
# strangers. Exact spelling is compared only when the names are already a fuzzy match.
PRIOR_AGREEMENT = {
    "first_name": (0.98, 0.03, 0.02, 0.20),
    "first_name_spelling": (0.85, 0.10, 0.50, 0.70),
    "last_name": (0.90, 0.90, 0.60, 0.20),
    "last_name_spelling": (0.70, 0.95, 0.95, 0.70),
    "birth_date": (0.95, 0.99, 0.01, 0.10),
    "insurance": (0.60, 0.01, 0.01, 0.01),
    "contact": (0.40, 0.10, 0.10, 0.01),
    "zip": (0.80, 0.85, 0.70, 0.05),
    "street": (0.40, 0.60, 0.60, 0.01),
    "payment": (0.30, 0.40, 0.40, 0.30),
}
_SHARED_EVIDENCE_KINDS = ("insurance", "contact", "zip", "street", "payment")
_EVIDENCE_KINDS = (*_SHARED_EVIDENCE_KINDS, "origin")
_NAME_FIELDS = ("first_name", "last_name")
_EXACT_MATCH_FIELDS = ("birth_date", *_SHARED_EVIDENCE_KINDS)
_COMPARISON_FIELDS = (*_NAME_FIELDS, *_EXACT_MATCH_FIELDS)
# Fields on which unrelated people can agree by chance.
_CHANCE_MATCH_FIELDS = (*_NAME_FIELDS, "birth_date", "zip")

# Name matching allows one edit per this many letters, up to two edits.
_LETTERS_PER_EDIT = 4

# Weight of the prior, as a pseudo-count of pairs per class.
_PRIOR_PAIRS = 20
_EM_ITERATIONS = 100


def resolve_user_identities(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Merge user ids whose match probability is at least ``threshold``.

    Writes ``person``, with one golden record per person, and ``person_account``, which maps user
    ids to person ids. Returns every user id joined to its golden record.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    accounts, users, evidence = build_user_tables(
        read_raw_tables(spark, data_dir, ["user", "bank", "credit_card"])
    )
    pairs = materialize(
        compare_pairs(candidate_pairs(users, evidence), users, evidence)
    )
    values = build_comparison_values(users, evidence)
    probability = fit_match_probability(pairs, values)
    extra_pairs = find_acceptable_pairs(values, probability >= threshold).join(
        pairs, ["a", "b"], "anti"
    )
    pairs = pairs.union(compare_pairs(materialize(extra_pairs), users, evidence))
    scored = pairs.select("a", "b", probability.alias("probability"))
    matches = materialize(scored.filter(F.col("probability") >= threshold))
    clusters = (
        matches.select(F.explode(F.array("a", "b")).alias("node"), "probability")
        .groupBy("node")
        .agg(F.max("probability").alias("match_probability"))
        .join(connected_components(matches), "node", "left")
        .selectExpr(
            "node AS stand_in",
            "coalesce(component, node) AS person",
            "match_probability",
        )
    )
    person_accounts = warehouse.save(
        skew_join(users, clusters, "stand_in", "left").selectExpr(
            "user_id", "coalesce(person, user_id) AS person_id", "match_probability"
        ),
        "person_account",
        IDENTITY,
    )
    golden_records = warehouse.save(
        _build_golden_records(accounts, person_accounts), "person", IDENTITY
    )
    return salted_join(person_accounts, golden_records, "person_id")


def build_user_tables(
    raw_tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the account records, per-user comparison attributes and shared evidence.

    An item unique to one user cannot match, so it only marks its evidence kind as present.
    """

    def materialize_all(**tables: DataFrame) -> Iterable[DataFrame]:
        spark = raw_tables["user"].sparkSession
        return run_in_parallel(
            spark, lambda name: materialize(tables[name]), tables
        ).values()

    accounts, user_evidence = materialize_all(
        accounts=_latest_account_values(raw_tables["user"]),
        holdings=_group_evidence_by_user(_extract_evidence(raw_tables)),
    )
    users, evidence = materialize_all(
        users=_summarize_users(accounts, user_evidence),
        evidence=_find_shared_items(user_evidence),
    )
    release(user_evidence)
    return accounts, users, evidence


def build_comparison_values(users: DataFrame, evidence: DataFrame) -> DataFrame:
    """Materialize each representative user's hashed comparison values, as one array per field.

    Also includes the name strings (``texts``), a bitmask of populated fields (``has``) and a
    surrogate key (``number``) that is more compact than the user id.
    """
    item_aggs = [_collect_items(kind) for kind in _SHARED_EVIDENCE_KINDS]
    user_items = evidence.groupBy("user_id").agg(F.struct(*item_aggs).alias("held"))
    names = {name: _first_word(F.col(name)) for name in _NAME_FIELDS}
    scalar_fields = names | {"birth_date": F.col("born")}

    def to_hash_array(value: Column) -> Column:
        return F.when(value.isNotNull(), F.array(F.xxhash64(value))).otherwise(
            F.array()
        )

    representatives = users.filter("user_id = stand_in").join(
        user_items, "user_id", "left"
    )
    return materialize(
        representatives.select(
            "user_id",
            F.monotonically_increasing_id().alias("number"),
            _to_bitmask(
                [
                    *map(F.isnotnull, scalar_fields.values()),
                    *map(F.col, _SHARED_EVIDENCE_KINDS),
                ]
            ).alias("has"),
            F.struct(*[text.alias(name) for name, text in names.items()]).alias(
                "texts"
            ),
            *[
                to_hash_array(value).alias(field)
                for field, value in scalar_fields.items()
            ],
            *[
                F.coalesce(f"held.{kind}", F.array()).alias(kind)
                for kind in _SHARED_EVIDENCE_KINDS
            ],
        )
    )


def find_acceptable_pairs(values: DataFrame, match_condition: Column) -> DataFrame:
    """Return all pairs (``a``, ``b``) that satisfy ``match_condition``, plus some near misses.

    A pair must agree on every field in at least one minimal agreement set. These sets depend on the
    fields populated for both users, so the rules for sparse accounts do not pair complete ones.

    One user in each pair probes for the other with a join key built in stages: exact-match fields
    first, then each name. Only keys shared with another user are expanded with the next name's
    spelling variants, because the number of variants grows with the number of users.
    """
    spark = values.sparkSession
    presence_masks = [
        row.has
        for row in values.groupBy("has").count().orderBy("count", "has").collect()
    ]
    roles = _assign_join_roles(
        _minimal_agreement_sets(spark, match_condition), presence_masks
    )
    roles = spark.createDataFrame(
        roles, "needs int, has int, seeks array<int>, sought boolean"
    )
    roles = F.broadcast(roles)
    variants = _name_variants(values)

    def is_required(field: str) -> Column:
        return F.getbit("needs", F.lit(_COMPARISON_FIELDS.index(field))) == 1

    df = values.repartition(get_shuffle_partitions(spark), "number").join(roles, "has")
    empty_mask = _to_bitmask([F.size(field) == 0 for field in _COMPARISON_FIELDS])
    df = df.filter(F.col("needs").bitwiseAND(empty_mask) == 0)
    df = df.withColumn("key", F.xxhash64("needs"))
    for field in _EXACT_MATCH_FIELDS:
        key_values = F.when(is_required(field), F.col(field)).otherwise(
            F.array(F.lit(0))
        )
        df = df.withColumn("value", F.explode(key_values))
        df = df.withColumn("key", F.xxhash64("key", "value"))
    df = df.withColumns(
        {name: F.when(is_required(name), F.get(name, 0)) for name in _NAME_FIELDS}
    )

    probes = df.filter(F.size("seeks") > 0)
    targets = df.filter("sought")
    probes = probes.withColumnRenamed("sought", "finds_itself")
    for name in _NAME_FIELDS:
        # Avoid a broadcast join: keys outnumber users, which the input size does not reflect.
        probes = skew_join(probes, targets.groupBy("key").count().hint("merge"), "key")
        probes = probes.filter(F.col("count") > F.col("finds_itself").cast("int")).drop(
            "count"
        )
        field_variants = variants.filter(F.col("name") == name)["own", "near"].toDF(
            name, "near"
        )
        spellings = F.concat(F.array(name), F.coalesce("near", F.array()))
        probes = (
            skew_join(probes, field_variants, name, "left")
            .withColumn("value", F.explode(spellings))
            .withColumn("key", F.xxhash64("key", "value"))
            .withColumn("finds_itself", F.expr(f"finds_itself AND value <=> {name}"))
            .drop("near")
        )
        targets = targets.withColumn("key", F.xxhash64("key", name))

    targets = targets.selectExpr("key", "number AS other", "has AS other_has")
    pairs = skew_join(
        probes["key", "number", "needs", "has"], targets.hint("merge"), "key"
    )
    pairs = pairs.join(roles, ["needs", "has"]).filter(
        "array_contains(seeks, other_has)"
    )
    pairs = canonicalize_edges(pairs.selectExpr("number AS a", "other AS b"))
    for side in ("a", "b"):
        with_user_id = skew_join(
            pairs, values["number", "user_id"].toDF(side, "user_id"), side
        )
        pairs = with_user_id.withColumn(side, F.col("user_id")).drop("user_id")
    return canonicalize_edges(pairs)


def _name_variants(values: DataFrame) -> DataFrame:
    """Materialize a lookup from each name hash (``own``) to its variants' hashes (``near``)."""
    names = values.select("texts.*").unpivot([], list(_NAME_FIELDS), "name", "text")
    similar_pairs = find_similar_text_pairs(
        materialize(names.dropna().distinct()), ["name"]
    )
    similar_pairs = similar_pairs.filter(_names_match(F.col("text_a"), F.col("text_b")))
    a, b = F.xxhash64("text_a"), F.xxhash64("text_b")
    symmetric_pairs = similar_pairs.select(
        "name", F.stack(F.lit(2), a, b, b, a).alias("own", "to")
    )
    return materialize(
        symmetric_pairs.groupBy("name", "own").agg(F.collect_list("to").alias("near"))
    )


def _minimal_agreement_sets(
    spark: SparkSession, match_condition: Column
) -> dict[int, list[int]]:
    """Map each set of compared fields to its minimal accepted agreement sets, all as bitmasks."""
    name_states = [(True, True), (True, False), (False, None), (None, None)]
    exact_states = [(True, False, None)] * (len(_COMPARISON_FIELDS) - len(_NAME_FIELDS))
    rows = [
        (*first, *last, *rest)
        for first, last, *rest in product(name_states, name_states, *exact_states)
    ]
    patterns = spark.createDataFrame(
        rows, ", ".join(f"{c} boolean" for c in PRIOR_AGREEMENT)
    )
    mask_cols = [
        _to_bitmask([predicate(field) for field in _COMPARISON_FIELDS])
        for predicate in (F.isnotnull, F.col)
    ]
    accepted = defaultdict(set)
    for compared_mask, agreement_mask in (
        patterns.coalesce(1).filter(match_condition).select(*mask_cols).collect()
    ):
        accepted[compared_mask].add(agreement_mask)
    return {
        compared_mask: [
            mask
            for mask in masks
            if not any(mask != other == mask & other for other in masks)
        ]
        for compared_mask, masks in accepted.items()
    }


def _assign_join_roles(
    agreement_sets: Mapping[int, list[int]], presence_masks: Sequence[int]
) -> list[tuple]:
    """Return join roles as (required mask, presence mask, masks to probe, is target) tuples.

    For each pair of ``presence_masks``, the earlier one is the probe side. Probing is more
    expensive, so the rarest masks should come first.
    """
    targets_by_role = defaultdict(list)
    target_roles = set()
    for probe_mask, target_mask in combinations_with_replacement(presence_masks, 2):
        for required_mask in agreement_sets.get(probe_mask & target_mask, ()):
            targets_by_role[required_mask, probe_mask].append(target_mask)
            target_roles.add((required_mask, target_mask))
    return [
        (*role, targets_by_role[role], role in target_roles)
        for role in sorted({*targets_by_role, *target_roles})
    ]


def _to_bitmask(flags: Sequence[Column]) -> Column:
    return sum(F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))


def _expected_chance_matches(values: DataFrame) -> Column:
    """Estimate how many user pairs agree by chance on the fields that a given pair agrees on."""
    field_values = values.withColumn("all", F.array(F.lit(0).cast("long")))
    field_values = field_values.unpivot(
        [], ["all", *_CHANCE_MATCH_FIELDS], "thing", "values"
    )
    counts = (
        field_values.select("thing", F.explode("values"))
        .groupBy("thing", "col")
        .count()
    )
    pair_counts = dict(
        counts.groupBy("thing").agg(F.expr("sum(count / 2 * (count - 1))")).collect()
    )
    n_pairs = max(pair_counts.get("all", 0.0), 1.0)
    expected = F.lit(n_pairs)
    for field in _COMPARISON_FIELDS:
        agreement_prob = (
            max(pair_counts.get(field, 0.0), 1.0) / n_pairs
            if field in _CHANCE_MATCH_FIELDS
            else 0.0
        )
        expected *= F.when(F.col(field), agreement_prob).otherwise(1.0)
    return expected


def fit_match_probability(pairs: DataFrame, values: DataFrame) -> Column:
    """Fit the mixture to ``pairs`` by expectation maximisation and return the match probability.

    Each comparison is true, false, or null if either side is missing the value. Spark aggregates
    the pairs into counts of at most 4**2 * 3**6 patterns, and EM iterates only over those counts.

    The training pairs do not represent the many unrelated users, who often share a name. Chance
    matches are estimated from :func:`build_comparison_values`, so the result is valid for any pair.
    """
    prior = np.array(list(PRIOR_AGREEMENT.values()))
    pattern_counts = pairs.groupBy(*PRIOR_AGREEMENT).count().collect()
    patterns = np.array(pattern_counts, dtype=float).reshape(-1, len(prior) + 1)
    agrees = patterns[:, :-1] == 1
    differs = patterns[:, :-1] == 0
    counts = patterns[:, -1:]

    agreement_probs, class_sizes = prior, np.ones(prior.shape[1])
    for _ in range(_EM_ITERATIONS):
        likelihood = class_sizes * np.exp(
            agrees @ np.log(agreement_probs) + differs @ np.log1p(-agreement_probs)
        )
        expected_counts = counts * likelihood / likelihood.sum(axis=1, keepdims=True)
        compared_counts = (agrees | differs).T @ expected_counts
        agreement_probs = (agrees.T @ expected_counts + _PRIOR_PAIRS * prior) / (
            compared_counts + _PRIOR_PAIRS
        )
        class_sizes = expected_counts.sum(axis=0) + _PRIOR_PAIRS

    def compute_class_weight(kind: int) -> Column:
        result = F.lit(float(class_sizes[kind]))
        for name, p in zip(
            PRIOR_AGREEMENT, agreement_probs[:, kind].tolist(), strict=True
        ):
            result *= F.when(F.col(name), p).when(~F.col(name), 1 - p).otherwise(1.0)
        return result

    weights = [compute_class_weight(kind) for kind in range(len(class_sizes))]
    return weights[0] / (sum(weights) + _expected_chance_matches(values))


def _latest_account_values(profiles: DataFrame) -> DataFrame:
    """Return one row per user with each record column's latest valid ``value`` and load time."""
    values = {name: _trim_to_null(F.col(name)) for name in RECORD_COLUMNS}
    values["date_of_birth"] = parse_date(F.col("date_of_birth"))
    values["email"] = F.when(F.col("email").contains("@"), values["email"])
    address = F.struct("street_address", "city", "zip_code", "state", "country")
    values["address"] = F.when(
        F.coalesce("street_address", "zip_code").isNotNull(), address
    )
    timestamped = drop_null_user_ids(profiles).select(
        "user_id",
        loaded_at("user").alias("at"),
        *[v.alias(name) for name, v in values.items()],
    )
    latest_values = [
        F.max(
            F.when(F.isnotnull(name), F.struct("at", F.col(name).alias("value")))
        ).alias(name)
        for name in RECORD_COLUMNS
    ]
    return timestamped.groupBy("user_id").agg(*latest_values)


def _extract_evidence(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extract each user's distinct evidence from all rows, as a ``kind`` and a hashed ``item``."""
    zip_code = parse_integer(F.col("zip_code")).cast("string")
    birth_date = parse_date(F.col("date_of_birth")).cast("string")
    exprs_by_table = {
        "user": [
            ("insurance", _extract_digits("social_insurance_number")),
            (
                "contact",
                F.when(F.col("email").contains("@"), normalize_text(F.col("email"))),
            ),
            ("contact", F.ltrim(_extract_digits("phone_number"), F.lit("0"))),
            ("zip", zip_code),
            (
                "street",
                F.concat(
                    zip_code,
                    F.lit(" "),
                    normalize_text(_trim_to_null(F.col("street_address"))),
                ),
            ),
            ("origin", F.concat(zip_code, F.lit(" "), birth_date)),
        ],
        "credit_card": [("payment", _extract_digits("credit_card_number"))],
        "bank": [("payment", normalize_text(F.col("iban")))],
    }

    def extract_from_table(table: str) -> DataFrame:
        items = [
            F.struct(F.lit(kind).alias("kind"), v.alias("value"))
            for kind, v in exprs_by_table[table]
        ]
        return drop_null_user_ids(raw_tables[table]).select(
            "user_id", F.inline(F.array(*items))
        )

    values = union_all(map(extract_from_table, exprs_by_table)).filter(
        F.col("value") != ""
    )
    return values.select(
        "user_id", "kind", F.xxhash64("kind", "value").alias("item")
    ).distinct()


def _group_evidence_by_user(evidence: DataFrame) -> DataFrame:
    """Collect each user's distinct items by kind. The ``number`` key is stable once materialized."""
    user_evidence = evidence.groupBy("user_id").agg(
        *map(_collect_items, _EVIDENCE_KINDS)
    )
    return user_evidence.withColumn("number", F.monotonically_increasing_id())


def _collect_items(kind: str) -> Column:
    return F.collect_set(F.when(F.col("kind") == kind, F.col("item"))).alias(kind)


def _find_shared_items(user_evidence: DataFrame) -> DataFrame:
    """Return one row per user and ``item``, for items shared by multiple users."""
    # Most items have one user, so shuffle the compact key and join user ids only to shared items.
    user_items = user_evidence.unpivot("number", list(_EVIDENCE_KINDS), "kind", "items")
    user_items = user_items.select("number", "kind", F.explode("items").alias("item"))
    duplicate_items = user_items.groupBy("item").count().filter(F.col("count") > 1)
    shared = salted_join(user_items, duplicate_items, "item", "left_semi")
    return skew_join(shared, user_evidence["number", "user_id"], "number").drop(
        "number"
    )


def _summarize_users(accounts: DataFrame, user_evidence: DataFrame) -> DataFrame:
    """Return each user's names, birth date, evidence count and a presence flag per evidence kind.

    Users with identical comparison values share a representative, ``stand_in``: their smallest id.
    """
    items = F.concat(*_EVIDENCE_KINDS)
    presence_flags = [(F.size(kind) > 0).alias(kind) for kind in _SHARED_EVIDENCE_KINDS]
    digest = F.aggregate(
        items, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    ).alias("digest")
    evidence_stats = user_evidence.select(
        "user_id", F.size(items).alias("items"), digest, *presence_flags
    )
    names = [normalize_text(F.col(name)["value"]).alias(name) for name in _NAME_FIELDS]
    users = accounts.select(
        "user_id", *names, F.col("date_of_birth.value").alias("born")
    )
    users = users.join(evidence_stats, "user_id", "left")
    dedup_keys = [*_NAME_FIELDS, "born", "digest"]
    groups = users.groupBy(*dedup_keys).agg(
        F.min("user_id").alias("stand_in"), F.expr("count(*) n")
    )
    representatives = materialize(groups.filter(F.col("n") > 1).drop("n"))
    users = skew_join(users, representatives, dedup_keys, "left", nulls_match=True)
    return users.withColumn("stand_in", F.coalesce("stand_in", "user_id"))


def _build_golden_records(accounts: DataFrame, person_accounts: DataFrame) -> DataFrame:
    """Build one record per person from the latest values across their accounts."""
    accounts = drop_null_user_ids(accounts)
    matched = person_accounts.filter(F.isnotnull("match_probability"))
    # Aggregate unmatched accounts separately, because the join has already partitioned them by id.
    unmatched = accounts.join(matched, "user_id", "anti").withColumnRenamed(
        "user_id", "person_id"
    )
    record_aggs = [
        F.count("*").alias("accounts"),
        *[F.max(c)["value"].alias(c) for c in RECORD_COLUMNS],
    ]
    subsets = (accounts.join(matched, "user_id"), unmatched)
    merged = union_all(df.groupBy("person_id").agg(*record_aggs) for df in subsets)
    return merged.select("*", "address.*").drop("address")


def candidate_pairs(users: DataFrame, evidence: DataFrame) -> DataFrame:
    """Generate training pairs (``a``, ``b``) of representatives, including all plausible pairs.

    Each combination of three agreeing fields becomes a blocking key and a string to fuzzy-match.
    Every combination includes a name, so a card shared by millions only pairs users with similar
    names. A representative of multiple users is also paired with itself.
    """
    representatives = users.filter("user_id = stand_in").select(
        "user_id", F.struct("*").alias("user")
    )
    strong_evidence = evidence.filter(F.col("kind") != "zip").drop("kind")
    user_items = materialize(skew_join(strong_evidence, representatives, "user_id"))

    def assign_blocks(
        df: DataFrame, text: Column, kind: str, *key_cols: str
    ) -> DataFrame:
        block_key = F.when(
            F.isnotnull(key_cols[-1]), F.xxhash64(F.lit(kind), *key_cols)
        )
        return df.select(
            F.col("user_id").alias("id"), block_key.alias("block"), text.alias("text")
        )

    user = F.col("user")
    blocking_passes = [
        assign_blocks(representatives, _short_name(user), "born", "user.born"),
        assign_blocks(user_items, _short_name(user), "item", "item"),
        *[
            assign_blocks(
                user_items, _first_word(user[name]), name, "item", "user.born"
            )
            for name in _NAME_FIELDS
        ],
    ]
    blocked_names = materialize(union_all(blocking_passes).dropna())
    similar_pairs = find_similar_id_pairs(
        blocked_names, ["block"], find_hot_keys(blocked_names, ["block"])
    )
    # One pair per user with shared evidence gives the model examples of relatives and strangers.
    evidence_pairs = build_spanning_edges(
        user_items.selectExpr("user_id AS node", "item AS hub")
    )
    self_pairs = users.filter("user_id != stand_in").selectExpr(
        "stand_in AS a", "stand_in AS b"
    )
    return canonicalize_edges(similar_pairs.drop("edits").union(evidence_pairs)).union(
        self_pairs.distinct()
    )


def compare_pairs(pairs: DataFrame, users: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the pairs (``a``, ``b``) with one column per comparison and a ``plausible`` flag."""
    for side in ("a", "b"):
        user_attributes = users.select(
            F.col("user_id").alias(side), F.struct("*").alias(f"of_{side}")
        )
        pairs = skew_join(pairs, user_attributes, side)
    a, b = F.col("of_a"), F.col("of_b")
    pairs = materialize(
        pairs.select(
            "a",
            "b",
            *[_names_match(a[name], b[name]).alias(name) for name in _NAME_FIELDS],
            *[
                F.when(_names_match(a[name], b[name]), a[name] == b[name]).alias(
                    f"{name}_spelling"
                )
                for name in _NAME_FIELDS
            ],
            (F.levenshtein(_short_name(a), _short_name(b), MAX_EDITS) >= 0).alias(
                "whole_name"
            ),
            (a["born"] == b["born"]).alias("birth_date"),
            *[
                F.when(a[kind] & b[kind], False).alias(kind)
                for kind in _SHARED_EVIDENCE_KINDS
            ],
            F.when(a["items"] <= b["items"], F.col("a"))
            .otherwise(F.col("b"))
            .alias("user_id"),
        )
    )
    # Probe with the user who has fewer evidence items, so an account with millions of cards does
    # not cause a join fan-out for every pair it belongs to.
    other_user_id = F.when(F.col("user_id") == F.col("a"), F.col("b")).otherwise(
        F.col("a")
    )
    probes = salted_join(evidence, pairs["a", "b", "user_id"], "user_id")
    probes = probes.withColumn("user_id", other_user_id)
    matched_items = skew_join(probes, evidence, ["user_id", "item"], "left_semi")
    matched_kinds = matched_items.groupBy("a", "b").agg(
        F.collect_set("kind").alias("kinds")
    )
    agreement_cols = {
        kind: F.when(F.array_contains("kinds", kind), True).otherwise(F.col(kind))
        for kind in _SHARED_EVIDENCE_KINDS
    }
    comparisons = pairs.join(matched_kinds, ["a", "b"], "left").withColumns(
        agreement_cols
    )
    first_match, last_match, dob_match = map(F.col, (*_NAME_FIELDS, "birth_date"))
    has_evidence = F.exists("kinds", lambda kind: kind != "zip")
    full_name_match = first_match & last_match & F.col("whole_name")
    plausible = (full_name_match & (dob_match | has_evidence)) | (
        (first_match | last_match) & dob_match & has_evidence
    )
    plausible = plausible.eqNullSafe(True).alias("plausible")
    return comparisons.select("a", "b", *PRIOR_AGREEMENT, plausible)


def _names_match(left: Column, right: Column) -> Column:
    """Check whether the first words of two names are within the allowed edit distance."""
    left = _first_word(left)
    right = _first_word(right)
    allowed_edits = F.greatest(F.length(left), F.length(right)) / _LETTERS_PER_EDIT
    return F.levenshtein(left, right, MAX_EDITS).between(0, allowed_edits)


def _first_word(name: Column) -> Column:
    return F.substring_index(F.translate(name, "-", " "), " ", 1)


def _short_name(user: Column) -> Column:
    return F.concat(
        _first_word(user["first_name"]), F.lit(" "), _first_word(user["last_name"])
    )


def _trim_to_null(text: Column) -> Column:
    return F.when(F.trim(text) != "", F.trim(text))


def _extract_digits(col_name: str) -> Column:
    return F.regexp_replace(col_name, "[^0-9]", "")
