"""gridhouse: facility-operations lakehouse jobs on Spark.

Bronze ingest of grid demand pages, capacity and billing exports and
ticket/RFI events; quality checks and quarantine; Silver cleaning and
deduplication; Gold daily KPI, cost, capacity/SLA and forecasting tables.
Every job is a DataFrame plan; I/O happens only at the edges.
"""

__version__ = "0.1.0"
