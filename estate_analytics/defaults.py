"""Default parameter values shared by several reports and jobs."""

from datetime import date

# Jobs never read the system clock, so that reruns are deterministic.
AS_OF = date(2023, 6, 1)

HOME_DISTRICT = "Верескино"
OTHER_DISTRICT = "Ольхомье"
MATERIAL = "панель"
CRITERION = "условия для детей"
SURNAME = "Вельмиров"

COMMISSION_RATE = 0.03
COMMISSION_FIXED = 15_000.0
COMMISSION_START = date(2017, 1, 10)
COMMISSION_END = date(2018, 2, 10)
PREMIUM_RATE = 0.15

MORTGAGE_PERCENT = 4.0
MORTGAGE_MONTHS = 12
DOWN_PAYMENT = 200_000.0

# A listing with any rating below this threshold cannot be sold.
MIN_SELLABLE_RATE = 2.0
# A listing with a mean rating above this threshold counts as well rated.
GOOD_MEAN_RATE = 3.5
