"""Storage-independent access to tables by name and by layer."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.schemas import Dimension, Layer


class TableSource(Protocol):
    """Interface for reading tables by name."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class LayerTables:
    """The tables of one layer, each read lazily from `source` on first access."""

    source: TableSource
    layer: Layer
    conditions: Mapping[Dimension, Column] = field(default_factory=dict)

    @cached_property
    def sales(self) -> DataFrame:
        return self.source.read(self.layer.sales.name)

    @cached_property
    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {
            dimension: self.dimension(dimension) for dimension in self.layer.dimensions
        }

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read one dimension table without opening the others."""
        dimension_df = self.source.read(self.layer.dimensions[dimension].name)
        return (
            dimension_df.filter(self.conditions[dimension])
            if dimension in self.conditions
            else dimension_df
        )

    def restricted(self, conditions: Mapping[Dimension, Column]) -> Self:
        """Return a copy with the dimensions filtered by `conditions`, so that joins drop non-matching sales."""
        return replace(self, conditions=conditions)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))
