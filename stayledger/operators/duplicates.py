"""Duplicate detection and merging for guests, since nothing prevents a guest from registering twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.names import normalize_text
from stayledger.operators.components import connected_components
from stayledger.operators.skew import lookup_join, get_shuffle_partitions
from stayledger.schema import BOOKINGS, TEXT
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables

# Approximate number of registrations from each side of a name match in one tile (salt bucket) of the join.
_TILE_SIZE = 256


def group_by_shared_contact(guests: DataFrame) -> DataFrame:
    """Group guests transitively by shared phone or email, returning each guest with its group's lowest id and size."""
    return guests.join(
        _build_match_groups(_extract_contact_keys(guests)), "guest_id", "left"
    ).select(
        "guest_id",
        F.coalesce("group_id", "guest_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def merge_registrations(tables: Tables) -> Change:
    """Merge transitively matching registrations into the one with the lowest id and reassign their bookings to it.

    Two registrations match if they have the same birth date, share a phone or email, and their names are within edit
    distance 1. Names are within that distance exactly when substituting or inserting one wildcard in each makes them
    equal. All registrations with the same wildcard key therefore match, so no pairwise comparison is needed.
    """
    with_birth_date = tables.guests.where(F.col("birth_date").isNotNull())
    contacts = _extract_contact_keys(
        with_birth_date, "birth_date", _full_name().alias("name")
    )
    candidates = materialise(
        _with_min_guest_id(
            contacts.withColumn("tie", F.concat_ws(" ", "birth_date", "tie"))
        )
    )

    def build_wildcard_keys(position: Column) -> Column:
        variants = (
            F.overlay("name", F.lit(""), position, F.lit(num_replaced))
            for num_replaced in (0, 1)
        )
        return F.array(
            *(
                F.concat_ws(" ", position, F.length("tie"), "tie", variant)
                for variant in variants
            )
        )

    match_keys = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length("name") + 1), build_wildcard_keys)
    )
    groups = _build_match_groups(
        candidates.select(
            "guest_id", F.explode(F.array_distinct(match_keys)).alias("tie")
        )
    )
    id_mapping = materialise(
        groups.selectExpr("guest_id", "group_id AS kept_id").where(
            "guest_id != kept_id"
        )
    )
    reassigned = lookup_join(
        tables.bookings, id_mapping, "guest_id", spread_by="booking_id"
    ).withColumn("guest_id", F.col("kept_id"))
    edits = [
        Edit("guests", "delete", id_mapping.select("guest_id")),
        Edit("bookings", "merge", reassigned.select(*BOOKINGS.columns)),
        Edit("merged_guests", "merge", id_mapping),
    ]
    return Change(edits, last_ids={"guests": tables.last_id("guests")})


def build_merge_report(before: Tables, after: Tables) -> DataFrame:
    """Return each pre-merge guest with its surviving id and its booking counts before and after the merge."""
    guests = before.guests.join(after.merged_guests, "guest_id", "left")
    for name, tables in (("bookings_before", before), ("bookings_after", after)):
        guests = guests.join(
            tables.bookings.groupBy("guest_id").agg(F.count("*").alias(name)),
            "guest_id",
            "left",
        )
    kept_id = F.coalesce("kept_id", "guest_id").alias("kept_id")
    return guests.select(
        "guest_id", kept_id, "bookings_before", "bookings_after"
    ).fillna(0)


def _full_name() -> Column:
    return F.concat_ws(" ", normalize_text("first_name"), normalize_text("last_name"))


def _extract_contact_keys(guests: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each guest's non-blank phone and email into one row per match key (``tie``)."""
    phone = F.concat(F.lit("tel:"), F.col("phone").cast(TEXT))
    email = F.concat(F.lit("mailto:"), F.nullif(normalize_text("email"), F.lit("")))
    return guests.select(
        "guest_id", *columns, F.explode(F.array(phone, email)).alias("tie")
    ).dropna(subset="tie")


def _with_min_guest_id(match_keys: DataFrame) -> DataFrame:
    """Keep rows whose match key (``tie``) is shared, and add the key's lowest guest id as ``a``."""
    key_stats = match_keys.groupBy("tie").agg(
        F.min("guest_id").alias("a"), F.count("*").alias("holders")
    )
    return lookup_join(
        match_keys,
        materialise(key_stats.where(F.col("holders") > 1).drop("holders")),
        "tie",
        spread_by="guest_id",
    )


def _build_match_groups(match_keys: DataFrame) -> DataFrame:
    """Assign ``group_id`` and ``group_size`` to guests that share a match key. A key with n guests adds n - 1 edges."""
    edges = (
        _with_min_guest_id(match_keys)
        .select("a", F.col("guest_id").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    components = materialise(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        components, groups, "component", spread_by="node"
    ).withColumnRenamed("node", "guest_id")


def similar_guests(guests: DataFrame) -> DataFrame:
    """Return pairs of guests with the same birth date and names within edit distance 1.

    Matching runs on distinct names, and blocking ensures that only near-identical names are compared. The cost
    therefore scales with the output size, even if a third of the rows share a placeholder birth date.
    """
    keyed_guests = guests.where(F.col("birth_date").isNotNull()).withColumn(
        "name", _full_name()
    )
    keyed_guests = keyed_guests.withColumn(
        "person", F.concat_ws(" ", "birth_date", "name")
    )
    persons = materialise(
        keyed_guests.groupBy("person", "birth_date", "name").agg(
            F.min("guest_id").alias("person_id"), F.count("*").alias("size")
        )
    )
    exact_matches = persons.where(F.col("size") > 1).select(
        "person",
        "size",
        F.col("person").alias("other_person"),
        F.col("size").alias("other_size"),
        F.lit(0).alias("distance"),
    )
    matches = materialise(exact_matches.unionByName(_match_within_one_edit(persons)))
    return _expand_to_guest_pairs(
        keyed_guests.select("person", "guest_id", "phone"), matches
    )


def _prefix_columns_with_other(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{column}" for column in df.columns))


def _match_within_one_edit(persons: DataFrame) -> DataFrame:
    """Find names at edit distance 1 by joining on variants with at most one character deleted (symmetric delete)."""
    name = F.col("name")

    def hash_deletion_variant(position: Column) -> Column:
        return F.xxhash64("birth_date", F.overlay(name, F.lit(""), position, F.lit(1)))

    # The position past the end deletes nothing, so the original name is also a variant.
    variants = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(name) + 1), hash_deletion_variant)
    )
    variant_index = persons.select("person_id", F.explode(variants).alias("variant"))
    shared_variants = materialise(
        variant_index.groupBy("variant").count().where(F.col("count") > 1)
    )
    shared_index = materialise(
        lookup_join(variant_index, shared_variants, "variant", spread_by="person_id")
    )
    # Salt frequent variants to avoid skew: split one side into tiles and replicate the other side to every tile.
    num_tiles = F.ceil(F.col("count") / _TILE_SIZE)
    salted = shared_index.select(
        "variant", "person_id", F.pmod(F.xxhash64("person_id"), num_tiles).alias("tile")
    )
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
    replicated = shared_index.select(
        "variant", F.col("person_id").alias("other_person_id"), all_tiles
    )
    candidates = (
        salted.hint("merge")
        .join(replicated, ["variant", "tile"])
        .where(F.col("person_id") < F.col("other_person_id"))
        .select("person_id", "other_person_id")
        .distinct()
    )
    return (
        candidates.join(persons, "person_id")
        .join(_prefix_columns_with_other(persons), "other_person_id")
        .where(F.levenshtein("name", "other_name") == 1)
        .select(
            "person", "size", "other_person", "other_size", F.lit(1).alias("distance")
        )
    )


def _expand_to_guest_pairs(guests: DataFrame, matches: DataFrame) -> DataFrame:
    """Expand person-level matches into guest pairs, salting both sides to spread large matches across tasks."""

    def num_tiles(size_column: str) -> Column:
        return F.ceil(F.col(size_column) / _TILE_SIZE)

    def salt_side(df: DataFrame, prefix: str, opposite_prefix: str) -> DataFrame:
        return (
            lookup_join(df, matches, f"{prefix}person", spread_by=f"{prefix}guest_id")
            .withColumn(
                f"{prefix}tile",
                F.pmod(F.xxhash64(f"{prefix}guest_id"), num_tiles(f"{prefix}size")),
            )
            .withColumn(
                f"{opposite_prefix}tile",
                F.explode(
                    F.sequence(F.lit(0), num_tiles(f"{opposite_prefix}size") - 1)
                ),
            )
            .repartition(get_shuffle_partitions(df), *join_keys)
        )

    join_keys = ["person", "other_person", "distance", "tile", "other_tile"]
    pairs = (
        salt_side(guests, "", "other_")
        .hint("merge")
        .join(salt_side(_prefix_columns_with_other(guests), "other_", ""), join_keys)
    )
    return pairs.where(
        (F.col("distance") > 0) | (F.col("guest_id") < F.col("other_guest_id"))
    ).select(
        F.least("guest_id", "other_guest_id").alias("guest_id"),
        F.greatest("guest_id", "other_guest_id").alias("other_guest_id"),
        "distance",
        F.col("phone").eqNullSafe(F.col("other_phone")).alias("same_phone"),
    )
