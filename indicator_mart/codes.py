"""Default codes and years used by the analyses."""

# Sex codes. The total is supplied by the publisher and never derived from the other two.
FEMALE = "F"
MALE = "M"
TOTAL = "_T"

# Headline indicators: under-five deaths per 1,000 live births, third-dose vaccine
# coverage in percent, and births per year. The code for births varies by export; with
# the built-in lookups, pass "DM_BRTS" as the weight indicator.
MORTALITY = "CME_MRY0T4"
VACCINE_COVERAGE = "IM_DTP3"
BIRTHS = "POP_BIRTHS"

# Year for snapshot reports and ten-year steps for trend reports.
SNAPSHOT_YEAR = 2024
STEP_YEARS = (1994, 2004, 2014, 2024)

# Units with special handling in the audits.
PERCENT_UNIT = "%"
COUNT_UNIT = "Persons"

# Fallback region and income group for countries missing from the metadata.
UNKNOWN = "Unknown"

# Benchmark report labels.
ABOVE_AVERAGE = "Above Average"
BELOW_AVERAGE = "Below Average"
