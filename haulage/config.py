"""Business rules that the report hard-codes, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass

# The data is cut at this instant; it is the default reporting clock.
DEFAULT_AS_OF = "2025-01-10 00:00:00"

# Receivables ageing buckets of the shipment report: (label, lowest age, highest age).
# There is deliberately no 11-15 day bucket; such bills fall through to the last label.
REPORT_AGEING_BUCKETS = (
    ("0 - 5 Days", None, 5),
    ("6 - 10 Days", 6, 10),
    ("16 - 30 Days", 16, 30),
)

# Gap-free buckets used by the receivables summaries.
GAP_FREE_AGEING_BUCKETS = (
    ("0 - 5 Days", None, 5),
    ("6 - 10 Days", 6, 10),
    ("11 - 15 Days", 11, 15),
    ("16 - 30 Days", 16, 30),
)


@dataclass(frozen=True)
class Rules:
    """Constants of the freight report.

    active_service_types: service types that the report covers.
    excused_reasons: failure reasons that extend the delivery deadline.
    extension_days: days added to the deadline for an excused failure.
    ageing_buckets: bucket list for shipment-level receivables ageing.
    overdue_label / closed_label / unbilled_label: fixed bucket names.
    """

    active_service_types: tuple[int, ...] = (1, 3)
    excused_reasons: tuple[int, ...] = (13, 14, 23)
    extension_days: int = 1
    ageing_buckets: tuple = REPORT_AGEING_BUCKETS
    overdue_label: str = "> 30 Days"
    closed_label: str = "Closed / Paid"
    unbilled_label: str = "Unbilled"


DEFAULT_RULES = Rules()
GAP_FREE_RULES = Rules(ageing_buckets=GAP_FREE_AGEING_BUCKETS)
