"""Business constants shared by the jobs.

Values here define results, so they are stated once and passed into the
operators as defaults.
"""

from datetime import datetime

# Default run time used for every audit stamp and every relative window.
DEFAULT_AS_OF = datetime(2026, 6, 1, 0, 0, 0)

# Energy demand tiers (MWh): below LOW is "low", LOW..HIGH inclusive "medium", above "high".
DEMAND_TIER_LOW = 5000.0
DEMAND_TIER_HIGH = 15000.0

# Peak hours are 9 through 18, both inclusive.
PEAK_HOUR_FIRST = 9
PEAK_HOUR_LAST = 18

# Capacity alert thresholds; each comparison is strict.
HIGH_UTILIZATION_PCT = 80.0
COOLING_ALERT_CELSIUS = 25.0
EFFICIENT_PUE = 1.5

# SLA tiers on unrounded mean availability: at least 99.9 platinum, at least 99.0 gold.
SLA_PLATINUM_PCT = 99.9
SLA_GOLD_PCT = 99.0

# Energy cost model: MWh -> kWh at a flat USD rate per kWh.
KWH_PER_MWH = 1000.0
USD_PER_KWH = 0.08

# Hours in a fully reported day, for data completeness.
HOURS_PER_DAY = 24

# Audit constants of the Bronze layers.
ENERGY_SOURCE_SYSTEM = "EIA_API"
ENERGY_SOURCE_ENDPOINT = "electricity/rto/region-data"
CSV_SOURCE_SYSTEM = "CSV_FACILITY_EXPORT"
SILVER_VERSION = "1.0"

# Quality check defaults.
ENERGY_VALUE_MIN = 0.0
ENERGY_VALUE_MAX = 100000.0
UTILIZATION_MIN = 0.0
UTILIZATION_MAX = 100.0
FRESHNESS_MAX_AGE_HOURS = 25.0
QUARANTINE_REASON = "failed_bronze_quality_check"

# Event integration constants.
TICKET_SOURCE = "freshdesk"
RFI_SOURCE = "procore"
TICKET_EVENT_GRID_TYPE = "integration.freshdesk.ticket"
ENVELOPE_DATA_VERSION = "1.0"
UNKNOWN_SOURCE = "unknown"
