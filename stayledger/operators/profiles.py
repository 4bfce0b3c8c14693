"""Register guests and employees, and apply partial updates (patches) to their profiles.

Each request is atomic. A null in a patch leaves the field unchanged, so a patch cannot clear a field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.rules import (
    any_of,
    violates_check_constraint,
    has_null_required_field,
)
from stayledger.functions.text_forms import parse_value
from stayledger.operators.feeds import (
    filter_accepted,
    first_matching_status,
    is_ok,
    deduplicate_by_seq,
    filter_ops,
    exclude_ops,
)
from stayledger.operators.running import (
    RangeSlices,
    last_non_null,
    with_row_number,
    running_count,
)
from stayledger.operators.skew import lookup_join, prefilter_by_keys
from stayledger.schema import DATE, GUESTS, LONG, TEXT, TIME, Table
from stayledger.sources.scratch import materialise
from stayledger.tables import Change, Edit, Tables, union


def _detail_columns(table: Table) -> list[str]:
    return [field.name for field in table.details]


def _cast_request_fields(
    requests: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Deduplicate requests, cast their fields to the table schema, and flag rows with invalid values as ``unfit``."""
    parsed_values = {
        field.name: parse_value(F.col(field.name), field)
        for field in table.details
        if field.dtype in (TEXT, DATE)
    }
    has_parse_error = any_of(
        F.col(name).isNotNull() & value.isNull()
        for name, value in parsed_values.items()
    )
    return deduplicate_by_seq(
        requests, *extra_columns, *_detail_columns(table)
    ).withColumns(
        {"unfit": has_parse_error | violates_check_constraint(table), **parsed_values}
    )


def register(tables: Tables, requests: DataFrame, table: Table) -> Change:
    """Insert a profile for each valid request, assigning ids in seq order. Identical profiles are not deduplicated."""
    status = first_matching_status(
        ("INVALID_VALUE", F.col("unfit") | has_null_required_field(table))
    )
    validated = _cast_request_fields(requests, table).withColumn("status", status)
    last_id = tables.last_id(table.name)
    with_ids = with_row_number(
        validated, table.key, ["seq"], after=last_id, only=is_ok(), like=requests
    )
    output_columns = [
        F.when(is_ok(), F.col(name)).alias(name) for name in table.columns
    ]
    outcomes = materialise(with_ids.select("seq", "status", *output_columns))
    new_profiles = filter_accepted(outcomes).select(*table.columns)
    return Change(
        [Edit(table.name, "append", new_profiles)],
        outcomes,
        {table.name: last_id + new_profiles.count()},
    )


def validate_patches(
    profiles: DataFrame, requests: DataFrame, table: Table
) -> DataFrame:
    """Return one row per patch with its typed fields and a validation status.

    If ``profiles`` has a ``registered_at`` column, patches with an earlier seq get the status NOT_FOUND.
    """
    registered_at = (
        F.col("registered_at")
        if "registered_at" in profiles.columns
        else F.lit(None).cast(LONG)
    )
    existing_keys = profiles.select(
        table.key, F.lit(True).alias("known"), registered_at.alias("registered_at")
    )
    typed_requests = _cast_request_fields(requests, table, "ts", table.key)
    status = first_matching_status(
        (
            "NOT_FOUND",
            F.col("known").isNull() | (F.col("registered_at") > F.col("seq")),
        ),
        ("INVALID_VALUE", F.col("unfit")),
    )
    joined = lookup_join(
        typed_requests, existing_keys, table.key, "left", spread_by="seq", like=requests
    )
    return joined.select("seq", "ts", *table.columns, status.alias("status"))


def _seq_if_not_null(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.col("seq"))


def _latest_non_null(name: str) -> Column:
    """Return an aggregate expression for the column's latest non-null value by seq."""
    return F.max_by(name, _seq_if_not_null(name))


def _apply_patches(profiles: DataFrame, requests: DataFrame, table: Table) -> Change:
    validated = materialise(validate_patches(profiles, requests, table))
    latest_values = (
        filter_accepted(validated)
        .groupBy(table.key)
        .agg(
            *(
                _latest_non_null(name).alias(f"new_{name}")
                for name in _detail_columns(table)
            )
        )
    )
    patched = profiles.join(latest_values, table.key).select(
        table.key,
        *(
            F.coalesce(f"new_{name}", name).alias(name)
            for name in _detail_columns(table)
        ),
    )
    return Change(
        [Edit(table.name, "merge", patched)],
        validated.select("seq", table.key, "status"),
    )


def patch(tables: Tables, requests: DataFrame, table: Table) -> Change:
    """Merge patches into the stored profiles, taking each field from the latest accepted patch that sets it."""
    return _apply_patches(tables[table.name], requests, table)


def with_patch_counts(
    profiles: DataFrame, outcomes: DataFrame, table: Table
) -> DataFrame:
    """Add a ``patches`` column with the number of accepted patches for each profile."""
    counts = (
        filter_accepted(outcomes).groupBy(table.key).agg(F.count("*").alias("patches"))
    )
    return profiles.join(counts, table.key, "left").fillna(0, ["patches"])


def apply_mixed(tables: Tables, requests: DataFrame, table: Table) -> Change:
    """Apply interleaved registrations and patches as if processed sequentially.

    Registrations don't depend on patches, so they are applied first. A patch can then reference any profile
    registered at an earlier seq.
    """
    registration_change = register(tables, filter_ops(requests, "add"), table)
    new_profiles = filter_accepted(registration_change.outcomes).select(
        *table.columns, F.col("seq").alias("registered_at")
    )
    profiles = tables[table.name].unionByName(new_profiles, allowMissingColumns=True)
    patch_change = _apply_patches(profiles, filter_ops(requests, "patch"), table)

    unknown_ops = deduplicate_by_seq(exclude_ops(requests, "add", "patch")).withColumns(
        {"status": F.lit("UNKNOWN_OP"), table.key: F.lit(None).cast(LONG)}
    )
    outcomes = union(
        df.select("seq", "status", F.when(is_ok(), F.col(table.key)).alias("person_id"))
        for df in (registration_change.outcomes, patch_change.outcomes, unknown_ops)
    )
    return Change(outcomes=outcomes) + registration_change + patch_change


def guest_history(guests: DataFrame, requests: DataFrame) -> DataFrame:
    """Build an SCD Type 2 guest history: the stored row as version 0, then a version per patch that changes a field."""
    detail_columns = _detail_columns(GUESTS)
    changed_versions = materialise(_build_changed_versions(guests, requests))
    initial_versions = guests.withColumns(
        {
            "version": F.lit(0).cast(LONG),
            "from_seq": F.lit(None).cast(LONG),
            "valid_from": F.lit(None).cast(TIME),
        }
    )
    end_times = changed_versions.select(
        "guest_id",
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    versions = initial_versions.unionByName(changed_versions).join(
        end_times, ["guest_id", "version"], "left"
    )
    return versions.select(
        "guest_id", "version", *detail_columns, "from_seq", "valid_from", "valid_to"
    )


def _build_changed_versions(guests: DataFrame, requests: DataFrame) -> DataFrame:
    detail_columns = _detail_columns(GUESTS)
    keyed_requests = requests.where(F.col("guest_id").isNotNull())
    stored_values = guests.select(
        "guest_id", *(F.col(name).alias(f"stored_{name}") for name in detail_columns)
    )
    valid_requests = _cast_request_fields(
        keyed_requests, GUESTS, "ts", "guest_id"
    ).where(~F.col("unfit"))
    patches = materialise(
        lookup_join(
            valid_requests,
            stored_values,
            "guest_id",
            spread_by="seq",
            like=keyed_requests,
        )
    )

    slices = RangeSlices(patches, "guest_id", ["seq"])
    forward_fills = {
        f"earlier_{name}": last_non_null(F.col(name)) for name in detail_columns
    }
    previous_values = {
        name: F.coalesce(f"earlier_{name}", f"stored_{name}") for name in detail_columns
    }
    has_changes = any_of(
        F.col(name).isNotNull() & ~F.col(name).eqNullSafe(previous_values[name])
        for name in detail_columns
    )
    effective_patches = slices.running(
        slices.assign(patches), before=True, **forward_fills
    ).where(has_changes)
    return slices.running(effective_patches, version=running_count()).select(
        "guest_id",
        "version",
        *(
            F.coalesce(name, previous_values[name]).alias(name)
            for name in detail_columns
        ),
        F.col("seq").alias("from_seq"),
        F.col("ts").alias("valid_from"),
    )


def merge_out_of_order_patches(tables: Tables, requests: DataFrame) -> Change:
    """Merge guest patches that may arrive late or be redelivered.

    ``guest_field_seqs`` tracks the seq that last set each field, so a late patch only updates fields that no
    newer patch has set.
    """
    detail_columns = _detail_columns(GUESTS)
    validated = materialise(validate_patches(tables.guests, requests, GUESTS))
    aggregations = [
        F.struct(
            *(_latest_non_null(name).alias(name) for name in detail_columns)
        ).alias("offered"),
        F.struct(
            *(F.max(_seq_if_not_null(name)).alias(name) for name in detail_columns)
        ).alias("offered_at"),
        F.max("seq").alias("seq"),
    ]
    updates = filter_accepted(validated).groupBy("guest_id").agg(*aggregations)
    if "guest_field_seqs" in tables:
        updates = updates.join(
            prefilter_by_keys(tables.guest_field_seqs, validated, "guest_id"),
            "guest_id",
            "left",
        )
    else:
        updates = updates.withColumns(
            {"set_at": F.col("offered_at"), "last_seq": F.col("seq")}
        )

    def latest_seq(name: str) -> Column:
        return F.greatest(f"offered_at.{name}", f"set_at.{name}")

    def latest_value(name: str) -> Column:
        is_latest = F.col(f"offered_at.{name}") == latest_seq(name)
        return F.when(is_latest, F.col(f"offered.{name}")).otherwise(F.col(name))

    merged = materialise(
        prefilter_by_keys(tables.guests, validated, "guest_id")
        .join(updates, "guest_id")
        .select(
            "guest_id",
            *(latest_value(name).alias(name) for name in detail_columns),
            F.struct(*(latest_seq(name).alias(name) for name in detail_columns)).alias(
                "set_at"
            ),
            F.greatest("seq", "last_seq").alias("last_seq"),
        )
    )
    edits = [
        Edit("guests", "merge", merged.select(*GUESTS.columns)),
        Edit(
            "guest_field_seqs", "merge", merged.select("guest_id", "set_at", "last_seq")
        ),
    ]
    return Change(edits, validated.select("seq", "status"))
