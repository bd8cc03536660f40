"""Labels with a special meaning in the feeds. They are always compared by exact match."""

NATION = "United States"

# Mortality reporting areas excluded from state comparisons.
NON_STATE_AREAS = ("United States", "Puerto Rico", "New York City")

# Vaccination location codes for the nation, its territories and associated states.
NON_STATE_CODES = ("US", "PR", "VI", "GU", "MP", "AS", "FM", "MH", "PW")

ALL_AGES = "All Ages"

# Age groups excluded from age comparisons.
NON_AGE_BANDS = ("All Ages", "Not stated")

# The indicator value type that is comparable across locations.
AGE_ADJUSTED = "Age-adjusted prevalence"

# Death counts in this range are suppressed for privacy and marked with this flag.
SUPPRESSED_MIN = 1
SUPPRESSED_MAX = 9
SUPPRESSED_FLAG = "suppressed"

# Load statuses recorded in the audit log.
SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
NO_DATA = "NO_DATA"
FAILED = "FAILED"
