"""Default reporting periods for jobs."""

from datetime import date

from cohortkit.functions.dates import Period

MEMBERSHIP_MONTH = Period.month(2020, 6)
PRIOR_YEAR_MONTH = Period.month(2019, 6)
SCORING_MONTH = Period.month(2020, 7)
ACTIVITY_PERIOD = Period(date(2020, 1, 1), date(2020, 6, 30))
ASSESSMENT_PERIOD = Period.year(2018)

TRAINING_YEAR = 2018
SCORING_YEAR = 2019
CURRENT_YEAR = 2020
PLAN_YEARS = (TRAINING_YEAR, SCORING_YEAR, CURRENT_YEAR)
