"""DuckDB SQL equivalent of the member feature mart, composed from the feature block queries."""

from cohortkit.plans.claims_sql import CLAIM_FEATURES, PHARMACY_TIER_FEATURES
from cohortkit.plans.conditions_sql import CONDITION_BURDEN
from cohortkit.plans.contacts_sql import CONTACT_FEATURES
from cohortkit.plans.mart import GAP_FLAGS, HEALTH_FLAGS, VISIT_FEATURES
from cohortkit.plans.membership_sql import ACTIVE_MEMBERS
from cohortkit.plans.quality_sql import MEASURE_COMPLIANCE

_ZERO_IMPUTED_COLUMNS = (
    *VISIT_FEATURES,
    "medical_cost",
    *HEALTH_FLAGS,
    "distinct_products",
    "calls",
    "grievances",
    "eligible",
    "gaps",
)

MEMBER_FEATURE_MART = f"""
SELECT person_id, member_id, age, tenure_months, facility_miles, has_pcp,
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in _ZERO_IMPUTED_COLUMNS)},
       {", ".join(f"coalesce({name}, -1) AS {name}" for name in GAP_FLAGS)}
FROM ({ACTIVE_MEMBERS})
LEFT JOIN ({CLAIM_FEATURES}) USING (member_id)
LEFT JOIN ({CONDITION_BURDEN}) USING (member_id)
LEFT JOIN ({PHARMACY_TIER_FEATURES}) USING (member_id)
LEFT JOIN ({CONTACT_FEATURES}) USING (member_id)
LEFT JOIN ({MEASURE_COMPLIANCE}) USING (person_id)
"""
