"""The four coded trip attributes and their code-to-label mappings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tripmart.schemas import PAYMENT_DIM, RATECODE_DIM, TRIP_DIM, VENDOR_DIM, Dimension

# Key of the unknown dimension member (null label). Missing and unrecognised codes map to it.
UNKNOWN_CODE = 99


@dataclass(frozen=True)
class CodedColumn:
    """A coded column of the trip files and the dimension that lists its values."""

    raw_column: str
    dimension: Dimension
    labels: dict[int, str]

    @property
    def key(self) -> str:
        return self.dimension.key

    @property
    def members(self) -> list[tuple[int, str | None]]:
        """The dimension rows, including the unknown member."""
        return [*self.labels.items(), (UNKNOWN_CODE, None)]

    def conformed(self) -> Column:
        """Return the raw code if recognised, else ``UNKNOWN_CODE`` (e.g. for null, NaN or 1.5)."""
        value = col(self.raw_column)
        return when(value.isin(*self.labels), value.cast("int")).otherwise(UNKNOWN_CODE)


# The published definitions of the codes in the trip files.
CODES = (
    CodedColumn(
        "vendorid", VENDOR_DIM, {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
    ),
    CodedColumn(
        "ratecodeid",
        RATECODE_DIM,
        {
            1: "Standard rate",
            2: "JFK",
            3: "Newark",
            4: "Nassau/Westchester",
            5: "Negotiated fare",
            6: "Group ride",
        },
    ),
    CodedColumn(
        "payment_type",
        PAYMENT_DIM,
        {
            1: "Credit card",
            2: "Cash",
            3: "No charge",
            4: "Dispute",
            5: "Unknown",
            6: "Voided trip",
        },
    ),
    CodedColumn("trip_type", TRIP_DIM, {1: "Street-hail", 2: "Dispatch"}),
)
CODE_KEYS = tuple(code.key for code in CODES)
