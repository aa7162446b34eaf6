"""Build the reporting star schema from the normalised layer, assigning new surrogate keys.

Each normalised id maps to its star id through the natural key. Both lookups are resolved on the
dimensions and stored as key maps, so the sales need one join per dimension instead of two.

Date ids increase with the date and each fact file is sorted by them, which enables data skipping for month filters.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tillhouse.functions.conditions import all_present, any_of, concat_matching_labels
from tillhouse.operators.copies import deduplicate_by_key, flag_duplicates_single_pass
from tillhouse.operators.joins import lookup
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.skew import hot_keys_of
from tillhouse.plans.dimensions import (
    MEMBER_KEY,
    dimension_rows,
    fits,
    dimensions_to_members,
    assign_member_ids,
    validate_dimensions,
    validate_sales,
)
from tillhouse.schemas import (
    DAY,
    DIMENSIONS,
    FACT_SALES,
    STAR,
    TEXT,
    Table,
    build_schema,
)
from tillhouse.sources.scratch import materialise
from tillhouse.sources.tables import LayerTables, TableSource
from tillhouse.sources.warehouse import Transaction

REJECTED_SALES = Table(
    "star_rejected_sales", build_schema(**FACT_SALES.types, reason=TEXT)
)

_KEY_MAPS = {dimension.name: f"{dimension.name}_key_map" for dimension in DIMENSIONS}
_STAR_IDS = {dimension.id: f"star_{dimension.id}" for dimension in DIMENSIONS}
_SUSPECT_SALES = "star_doubtful_sales"


def build_star(draft: Transaction, normalised: LayerTables) -> None:
    """Overwrite the star schema. Rejected sales are stored separately with their normalised ids and a reason."""
    write_dimensions(draft, normalised)
    write_facts(draft, normalised.sales)


def write_dimensions(draft: Transaction, normalised: LayerTables) -> None:
    """Overwrite the star dimensions with the distinct natural keys that fit their schema, and write the key maps."""
    nds_members = dimensions_to_members(normalised.dimensions)
    members = star_members(nds_members)
    writes = [
        partial(draft.replace, table.name, dimension_rows(members, d))
        for d, table in STAR.dimensions.items()
    ]
    run_concurrently(
        draft.spark,
        [
            *writes,
            partial(
                draft.route, key_maps(nds_members, members), "dimension", _KEY_MAPS
            ),
        ],
    )


def star_members(nds_members: DataFrame) -> DataFrame:
    """Assign new surrogate keys to the distinct normalised members that fit the star schema."""
    return assign_member_ids(
        nds_members.filter(fits(STAR)).select(*MEMBER_KEY).distinct()
    )


def key_maps(nds_members: DataFrame, members: DataFrame) -> DataFrame:
    """Return `dimension`, `nds_id` and `star_id` for every normalised id. `star_id` is null for excluded members."""
    old = nds_members.withColumnRenamed("member_id", "nds_id")
    new = members.withColumnRenamed("member_id", "star_id")
    return lookup(old, new, MEMBER_KEY, "left", nulls_match=True).select(
        "dimension", "nds_id", "star_id"
    )


def write_facts(draft: Transaction, sales: DataFrame, is_keyed: bool = False) -> None:
    """Overwrite the fact table using the transaction's key maps, and validate the star schema.

    Set `is_keyed` if the primary key of `sales` is already validated, to skip the shuffle for duplicate detection.
    """
    translated = _with_star_ids(draft, sales)
    if is_keyed:
        flagged = translated.withColumn("may_repeat", lit(False))
    else:
        flagged = flag_duplicates_single_pass(translated, "invoice_id", sales)
    run_concurrently(
        draft.spark,
        [
            partial(_write_rekeyed_facts, draft, flagged),
            partial(validate_dimensions, draft, STAR),
        ],
    )
    validate_sales(draft, STAR)


def _write_rekeyed_facts(draft: Transaction, translated: DataFrame) -> None:
    """Write sales with a unique, non-null invoice id and all four dimension keys directly to the fact table.

    Only the remaining sales need a second pass, and a validated layer has few or none of those.
    """
    is_clean = all_present("invoice_id", *_STAR_IDS.values()) & ~col("may_repeat")
    ids = {
        column: when(is_clean, col(star_id)).otherwise(col(column))
        for column, star_id in _STAR_IDS.items()
    }
    flagged = translated.withColumns(ids).select(
        *FACT_SALES.columns, is_clean.alias("is_plain")
    )
    sorted_sales = flagged.sortWithinPartitions("is_plain", DAY.id)
    draft.route(
        sorted_sales, "is_plain", {"true": FACT_SALES.name, "false": _SUSPECT_SALES}
    )

    draft.create(REJECTED_SALES.name, REJECTED_SALES.schema)
    if draft.folders(_SUSPECT_SALES):
        _resolve_suspect_sales(draft, _with_star_ids(draft, draft.read(_SUSPECT_SALES)))
    draft.drop(_SUSPECT_SALES)


def _with_star_ids(source: TableSource, sales: DataFrame) -> DataFrame:
    hot_keys = hot_keys_of(sales)
    for dimension in DIMENSIONS:
        key_map = source.read(_KEY_MAPS[dimension.name]).toDF(
            dimension.id, _STAR_IDS[dimension.id]
        )
        sales = lookup(sales, key_map, [dimension.id], "left", hot_keys=hot_keys)
    return sales


def _resolve_suspect_sales(draft: Transaction, suspect: DataFrame) -> None:
    """Deduplicate the valid suspect sales and append them to the fact table. Reject the rest.

    If an invoice's rows still conflict after re-keying, all are rejected, since the correct one cannot be determined.
    """
    suspect = materialise(suspect)
    candidates = suspect.filter(all_present("invoice_id", *_STAR_IDS.values())).select(
        *[
            col(_STAR_IDS.get(column, column)).alias(column)
            for column in FACT_SALES.columns
        ]
    )
    invoices = deduplicate_by_key(candidates, "invoice_id")
    flagged = lookup(
        suspect,
        invoices.filter("is_conflict").select("invoice_id", "is_conflict"),
        ["invoice_id"],
        "left",
    )
    reject_rules = {
        **{
            f"no_{dimension.name}": isnull(_STAR_IDS[dimension.id])
            for dimension in DIMENSIONS
        },
        "invoice_id_null": isnull("invoice_id"),
        "conflicting_invoice": isnotnull("is_conflict"),
    }
    rejected = flagged.filter(any_of(reject_rules.values())).withColumn(
        "reason", concat_matching_labels(reject_rules)
    )
    run_concurrently(
        draft.spark,
        [
            partial(
                draft.append,
                FACT_SALES.name,
                invoices.filter(~col("is_conflict")).drop("is_conflict"),
            ),
            partial(
                draft.replace,
                REJECTED_SALES.name,
                rejected.select(*REJECTED_SALES.columns),
            ),
        ],
    )
