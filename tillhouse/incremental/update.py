"""End-to-end incremental load: staging, normalised layer, quality checks and star schema in one transaction.

Unlike the standalone merges, this job validates every delivery against each layer's column widths and value ranges.
A delivery rejected by a layer is not applied there or downstream, so the invoice keeps its last valid version.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit, when

from tillhouse.functions.conditions import (
    any_of,
    first_matching_label,
    concat_matching_labels,
)
from tillhouse.incremental.deliveries import (
    deduplicate_by_invoice,
    with_sale_date_and_time,
)
from tillhouse.incremental.normalised import (
    ChangeSet,
    assign_merge_actions,
    merge_rows,
    upsert_sales,
)
from tillhouse.incremental.staging import (
    drop_stale_deliveries,
    note_ranks,
    set_aside,
    set_aside_without_id,
)
from tillhouse.operators.constraints import (
    enforce,
    exceeds_any_width,
    key_violations,
    width_violations,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.skew import hot_keys_of
from tillhouse.plans import normalise, quality
from tillhouse.plans.dimensions import MEMBER_KEY, extract_members, validate_sales
from tillhouse.schemas import (
    SOURCE_DECIMAL,
    MONEY,
    MONEY_SUM,
    NDS_SALES,
    NORMALISED,
    NORMALISED_TO_STAGING_NAMES,
    STAGING,
    STAR,
    Layer,
)
from tillhouse.session import temporary_settings
from tillhouse.sources.scratch import materialise, scratch_scope
from tillhouse.sources.tables import LayerTables, TableSource
from tillhouse.sources.warehouse import Transaction, Warehouse

UPDATE_OUTCOMES = "update_outcomes"
REJECTED_UPDATES = "rejected_updates"

# Layers in pipeline order, mapped to the data type of their reported totals.
_LAYER_AMOUNT_TYPES = {
    "staging": SOURCE_DECIMAL,
    "normalised": MONEY_SUM,
    "star": MONEY,
}

# The JVM does not JIT-compile methods above this size, and whole-stage codegen would put all checks in one method.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def update(
    warehouse: Warehouse, feeds: Sequence[DataFrame], source: TableSource | None = None
) -> DataFrame:
    """Apply each invoice's latest delivery to all three layers and commit them atomically.

    Ties between deliveries go to the feed listed first. Deliveries superseded by a previous update are
    skipped. The layers are read from `source`, which defaults to the current warehouse snapshot. Returns
    each invoice's outcome and resulting total in each layer.
    """
    source = source or warehouse.snapshot()
    deliveries = union_all(
        feed.select(lit(-index).alias("precedence"), "*")
        for index, feed in enumerate(feeds)
    )
    with scratch_scope(), temporary_settings(
        warehouse.spark, _CODEGEN_LIMIT_CONF
    ), warehouse.draft() as draft:
        latest = materialise(
            _validate_deliveries(
                drop_stale_deliveries(
                    draft, deduplicate_by_invoice(deliveries).drop("precedence")
                )
            )
        )
        rejected = latest.filter(isnotnull("layer")).select(
            *feeds[0].columns, "layer", "reason"
        )
        staged, *_ = run_concurrently(
            draft.spark,
            [
                partial(_update_staging, draft, source.read(STAGING.name), latest),
                partial(set_aside, draft, REJECTED_UPDATES, rejected),
                partial(note_ranks, draft, latest),
                partial(set_aside_without_id, draft, deliveries.drop("precedence")),
            ],
        )
        changes = _build_changes_by_layer(latest)
        sales = _update_layer(draft, source, NORMALISED, changes["normalised"])
        quality.log_checks(draft, draft.read(NDS_SALES.name), NDS_SALES.name)
        facts = _update_layer(draft, source, STAR, changes["star"])
        return draft.replace(
            UPDATE_OUTCOMES,
            _compute_outcomes(
                latest, dict(zip(_LAYER_AMOUNT_TYPES, (staged, sales, facts)))
            ),
        )


def _validate_deliveries(latest: DataFrame) -> DataFrame:
    """Add the first `layer` that rejects each delivery and the `reason`; both are null for voids and valid rows."""
    rules_by_layer = {
        "staging": width_violations(STAGING.widths),
        "normalised": normalise.rejection_rules(),
        "star": width_violations(
            {
                NORMALISED_TO_STAGING_NAMES.get(column, column): width
                for column, width in STAR.widths.items()
            }
        ),
    }
    layer = first_matching_label(
        {
            name: ~col("is_void") & any_of(rules.values())
            for name, rules in rules_by_layer.items()
        }
    )
    reason = coalesce(
        *[
            when(col("layer") == name, concat_matching_labels(rules))
            for name, rules in rules_by_layer.items()
        ]
    )
    return (
        with_sale_date_and_time(latest)
        .withColumn("layer", layer)
        .withColumn("reason", reason)
    )


def _is_accepted_by_layer(layer: str) -> Column:
    downstream_layers = list(_LAYER_AMOUNT_TYPES)[
        list(_LAYER_AMOUNT_TYPES).index(layer) + 1 :
    ]
    return isnull("layer") | col("layer").isin(downstream_layers)


def _update_staging(
    draft: Transaction, staging: DataFrame, latest: DataFrame
) -> DataFrame:
    incoming = latest.filter(_is_accepted_by_layer("staging") & ~col("is_void")).to(
        staging.schema
    )
    merged = merge_rows(
        draft,
        STAGING.name,
        staging,
        incoming,
        assign_merge_actions(latest, _is_accepted_by_layer("staging")),
        is_keyed=True,
    )
    upserted = merged.filter(col("fate") == "new")
    enforce(
        {
            f"primary key of {STAGING.name}": key_violations(upserted, ["invoice_id"]),
            f"widths of {STAGING.name}": upserted.filter(
                exceeds_any_width(STAGING.widths)
            ),
        }
    )
    return merged


def _build_changes_by_layer(latest: DataFrame) -> dict[str, ChangeSet]:
    """Build both change sets, computing members and hot keys once since star sales are a subset of normalised sales."""
    layer_filters = {
        name: _is_accepted_by_layer(name) for name in ("normalised", "star")
    }
    sales = normalise.to_normalised_schema(
        latest.filter(layer_filters["normalised"] & ~col("is_void"))
    )
    members = materialise(
        extract_members(
            sales,
            *[
                bool_or(is_accepted).alias(name)
                for name, is_accepted in layer_filters.items()
            ],
        )
    )
    hot_keys = hot_keys_of(sales)
    # A delivery with a null `is_void` is neither a sale nor a void, so it leaves these layers unchanged.
    sales_and_voids = latest.filter(isnotnull("is_void"))
    return {
        name: ChangeSet(
            sales.filter(is_accepted),
            assign_merge_actions(sales_and_voids, is_accepted),
            members.filter(name).select(*MEMBER_KEY),
            hot_keys,
        )
        for name, is_accepted in layer_filters.items()
    }


def _update_layer(
    draft: Transaction, source: TableSource, layer: Layer, changes: ChangeSet
) -> DataFrame:
    merged = upsert_sales(draft, LayerTables(source, layer), changes)
    validate_sales(draft, layer, merged.filter(col("fate") == "new"))
    return merged


def _compute_outcomes(
    latest: DataFrame, merged_by_layer: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute per-layer outcomes and totals in one shuffle of a few columns, reading only the delivered invoices."""
    dfs = [
        latest.select(
            "invoice_id",
            "is_void",
            *[
                (~_is_accepted_by_layer(name)).alias(f"fails_{name}")
                for name in _LAYER_AMOUNT_TYPES
            ],
        )
    ]
    outcomes = []
    totals = []
    is_superseded = col("fate") == "displaced"
    for name, total_type in _LAYER_AMOUNT_TYPES.items():
        layer_columns = is_superseded.alias(f"was_in_{name}"), when(
            ~is_superseded, col("total")
        ).alias(f"{name}_total")
        dfs.append(
            merged_by_layer[name]
            .filter(col("fate") != "kept")
            .select("invoice_id", *layer_columns)
        )
        is_void = col("is_void")
        existed = col(f"was_in_{name}")
        is_rejected = col(f"fails_{name}")
        cases = {
            "removed": is_void & existed,
            "absent": is_void,
            "rejected": is_rejected,
            "updated": existed,
        }
        outcomes.append(
            first_matching_label(cases, "inserted").alias(f"{name}_outcome")
        )
        totals.append(col(f"{name}_total").try_cast(total_type))
    combined = union_all(dfs)
    aggregates = [
        (F.sum if column.endswith("_total") else F.max)(column).alias(column)
        for column in combined.columns[1:]
    ]
    return (
        combined.groupBy("invoice_id")
        .agg(*aggregates)
        .select("invoice_id", *outcomes, *totals)
    )
