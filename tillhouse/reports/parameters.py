"""Dashboard parameters, their allowed values and the corresponding filter predicates."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# The values selectable on the dashboard, with their display labels.
MONTH_LABELS = {1: "Январь", 2: "Февраль", 3: "Март"}
CUSTOMER_LABELS = {
    1: "Female Member",
    2: "Female Normal",
    3: "Male Member",
    4: "Male Normal",
}
CUSTOMER_TYPES = ("Member", "Normal")


@dataclass(frozen=True)
class Parameters:
    """The selected month, customer group and customer type, each validated against its allowed values.

    A customer group is identified by its label: the gender and customer type, separated by a single space.
    """

    month: int = 1
    customer_group: str = "Male Normal"
    customer_type: str = "Normal"
    allowed_months: Collection[int] = tuple(MONTH_LABELS)
    allowed_customer_groups: Collection[str] = tuple(CUSTOMER_LABELS.values())
    allowed_customer_types: Collection[str] = CUSTOMER_TYPES

    def __post_init__(self) -> None:
        for name, value, allowed in (
            ("month", self.month, self.allowed_months),
            ("customer_group", self.customer_group, self.allowed_customer_groups),
            ("customer_type", self.customer_type, self.allowed_customer_types),
        ):
            if value not in allowed:
                raise ValueError(
                    f"{name} must be one of {list(allowed)}, not {value!r}"
                )

    def in_month(self) -> Column:
        """Return a predicate matching the selected month in any year."""
        return col("month_no") == self.month

    def in_customer_group(self) -> Column:
        """Return a predicate matching the selected customer group."""
        return is_customer_group(self.customer_group)

    def of_customer_type(self) -> Column:
        """Return a predicate matching the selected customer type, regardless of gender."""
        return col("customer_type") == self.customer_type


DEFAULTS = Parameters()


def is_customer_group(label: str) -> Column:
    """Return a predicate matching the label's gender and customer type exactly, regardless of stored ids."""
    gender, _, customer_type = label.partition(" ")
    return (col("gender") == gender) & (col("customer_type") == customer_type)


def label_of(column: str, labels: Mapping[int, str]) -> Column:
    """Map the column's values to their labels, returning null for unmapped values."""
    return coalesce(
        *[when(col(column) == value, label) for value, label in labels.items()]
    )
