"""Branch definitions, including the file format and schema of each sales feed."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Branch:
    """A branch and its feed. ``fields`` names its ID, city, amount and sale date columns."""

    feed: str
    city: str
    currency: str
    file_format: str
    fields: tuple[str, str, str, str]

    @property
    def dataset(self) -> str:
        """The dataset name used for the branch's files, directories and archive table."""
        return f"ventas_{self.feed}"


SANTIAGO = Branch(
    "santiago", "Santiago", "CLP", "csv", ("id_transaccion", "ciudad", "monto", "fecha")
)
LIMA = Branch(
    "lima",
    "Lima",
    "PEN",
    "parquet",
    ("transaction_id", "city", "local_value", "sales_date"),
)
BUENOS_AIRES = Branch(
    "buenos_aires",
    "Buenos Aires",
    "ARS",
    "json",
    ("tx_id", "sucursal", "total", "timestamp"),
)

BRANCHES = (SANTIAGO, LIMA, BUENOS_AIRES)
TEXT_BRANCHES = tuple(branch for branch in BRANCHES if branch.file_format != "parquet")
CITIES = tuple(branch.city for branch in BRANCHES)
