"""Propagate staging changes to the normalised layer and the star schema in a single transaction."""

from tillhouse.incremental.normalised import merge_staging
from tillhouse.incremental.staging import VOIDED_INVOICES
from tillhouse.incremental.star import merge_into_star
from tillhouse.schemas import NORMALISED, STAGING
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Warehouse


def merge_layers(warehouse: Warehouse) -> None:
    """Upsert staging into both downstream layers and delete the invoices voided since the last merge."""
    snapshot = warehouse.snapshot()
    staging = snapshot.read(STAGING.name)
    voided = snapshot.read_or_empty(VOIDED_INVOICES.name, VOIDED_INVOICES.schema)
    with warehouse.draft() as draft:
        merge_staging(draft, LayerTables(snapshot, NORMALISED), staging, voided)
        merge_into_star(draft, staging, voided)
        draft.drop(VOIDED_INVOICES.name)
