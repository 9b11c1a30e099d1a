"""Default dates for the predefined queries. The jobs themselves take dates as arguments."""

from datetime import date

from tallyhouse.periods import DateRange

MONTH = DateRange.month_of(date(2018, 1, 1))
QUARTER = DateRange(date(2018, 1, 1), date(2018, 3, 31))
LAST_MONTH = DateRange.month_of(QUARTER.last)

SEED_DATE = MONTH.day_before
REPORT_DATE = MONTH.day_after
MONTHLY_REPORT_DATES = (date(2018, 2, 1), date(2018, 3, 1), date(2018, 4, 1))
HANDOVER_DAYS = (date(2018, 2, 1), date(2018, 2, 15), date(2018, 3, 1))
