"""Tax ids, the placeholders that stand in for them, and contract serials."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.functions.text import empty_as_null

# Placeholders the portal uses for missing values.
NOT_DEFINED = "No Definido"
NOT_AWARDED = "No Adjudicado"

# Letters and punctuation found in formatted tax IDs, e.g. "NIT 610.000.186-4".
_ID_FORMATTING_PATTERN = "[A-Za-z \t\ufffd_/.,*-]"


def is_valid_supplier_id(id_column: str = "id_nit_proveedor") -> Column:
    """Check that the supplier ID is neither null nor a placeholder."""
    return F.col(id_column).isNotNull() & ~F.col(id_column).isin(
        NOT_DEFINED, NOT_AWARDED
    )


def undecorated_id(text: Column) -> Column:
    return empty_as_null(F.regexp_replace(text, _ID_FORMATTING_PATTERN, ""))


def base_tax_id(text: Column | str) -> Column:
    """Strip the document type, separators, leading zeros and check digit from a tax ID.

    Returns null for malformed IDs, including placeholders and all-zero values.
    """
    stripped = F.regexp_replace(text, r"[\s.,]", "")
    return empty_as_null(
        F.regexp_extract(stripped, r"^[A-Za-z:]*0*([1-9]\d*)(?:-\d)?\z", 1)
    )


def process_serial(process_id: Column | str = "id_proceso") -> Column:
    """Extract the serial number after "CO1.REQ.", the join key from a process to its contract."""
    return empty_as_null(F.substring(process_id, 9, 8))


def contract_serial(contract_id: Column | str = "id_contrato") -> Column:
    """Extract the serial number after the "CO1.PCCNTR." prefix."""
    return empty_as_null(F.substring(contract_id, 12, 8))


def extract_purchase_number(portfolio_id: Column | str) -> Column:
    """Extract a purchase ID's trailing digits without leading zeros, or null if none remain."""
    digits = F.reverse(F.regexp_extract(F.reverse(portfolio_id), r"^\d*", 0))
    return empty_as_null(F.ltrim(digits, F.lit("0")))
