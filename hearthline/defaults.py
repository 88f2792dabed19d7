"""Default reporting dates and periods."""

from hearthline.functions.months import Month, Period

REPORT_YEAR = 2023
REPORT_MONTH = 6
REPORT_DATE = Month(REPORT_YEAR, REPORT_MONTH).last_day
REPORT_PERIOD = Period(Month(2022, 1), Month(2023, 12))
EXTRACT_DATE = REPORT_PERIOD.last_day

# The cohort period covers months with at least six months of follow-up in the extract. Its last six months are
# held out for model evaluation, and models are trained on earlier data.
COHORT_PERIOD = Period(REPORT_PERIOD.first, REPORT_PERIOD.last.plus(-6))
SCORING_PERIOD = Period(COHORT_PERIOD.last.plus(-5), COHORT_PERIOD.last)
