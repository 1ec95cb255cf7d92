"""Published indicator labels, shared by the batch and streaming jobs."""

from typing import NamedTuple


class Label(NamedTuple):
    key: str
    group: str
    name: str


# Dashboards filter on these exact strings.
OTHER = "otros indicadores"
NON_COMPLIANCE = "indicadores incumplimiento"
DISQUALIFICATION = "indicadores por inhabilidad"

CONCENTRATION = Label("concentration", OTHER, "abuso de la contratación")
COSTLY_OFFERS = Label("costly_offers", OTHER, "ofertas Costosas")
INACTIVE_SUPPLIERS = Label(
    "inactive_suppliers", OTHER, "contratos con proveedores inactivos"
)
EXPOSED_PERSONS = Label("exposed_persons", OTHER, "contratos con proveedores PEP")
SENSITIVE_POSTS = Label(
    "sensitive_posts", OTHER, "contratos con proveedores con puestos sensibles"
)
CANCELLED_CONTRACTORS = Label(
    "cancelled_contractors", NON_COMPLIANCE, "contratistas con contratos cancelados"
)
DELIVERY_SHORTFALLS = Label(
    "delivery_shortfalls", NON_COMPLIANCE, "contratos con incumplimiento de entregas"
)
FINED_SUPPLIERS = Label("fined_suppliers", DISQUALIFICATION, "inhabilitados por multa")
UNFINISHED_WORKS = Label(
    "unfinished_works", DISQUALIFICATION, "inhabilitados por obras inconclusas"
)
FISCAL_LIABILITY = Label(
    "fiscal_liability", DISQUALIFICATION, "inhabilitados por responsabilidad fiscal"
)
