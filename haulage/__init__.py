"""haulage: part-truck-load freight analytics on Spark.

Bookings, linehaul trips, delivery attempts and bills go in; per-shipment
metrics (route, revenue, allocated truck cost, SLA status, receivables
ageing) and the summaries built on them come out. Every operator is a lazy
DataFrame transformation, so Catalyst plans the whole report as one job.
"""

from haulage.config import DEFAULT_AS_OF, Rules

__all__ = ["DEFAULT_AS_OF", "Rules"]
