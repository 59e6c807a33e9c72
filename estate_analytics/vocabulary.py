"""Russian-language lookup values and report labels."""

# Listing types. A serviced suite ("apartments") does not count as a flat.
FLAT = "Квартира"
HOUSE = "Дом"
APARTMENTS = "Апартаменты"

# Room type codes: kitchen, living room, toilet, bedroom.
ROOM_TYPES = {1: "Кухня", 2: "Гостиная", 3: "Туалет", 4: "Спальня"}

# One-room and two-room listings.
ROOM_COUNT_LABELS = {1: "Однокомнатная", 2: "Двухкомнатная"}

# Listing status: for sale, sold.
STATUS_LABELS = {True: "в продаже", False: "продано"}

# Grades from best to worst, as (minimum mean rating, index, label).
GRADES = (
    (9, "5 из 5", "превосходно"),
    (8, "4 из 5", "очень хорошо"),
    (7, "3 из 5", "хорошо"),
    (6, "2 из 5", "удовлетворительно"),
)
FAILING_INDEX = "1 из 5"
FAILING_LABEL = "неудовлетворительно"

# How long a listing took to sell.
VERY_FAST = "Очень быстро"
FAST = "Быстро"
SLOW = "Долго"
VERY_SLOW = "Очень долго"

# Price relative to the district mean.
ABOVE_MEAN = "Больше средней"
BELOW_MEAN = "Меньше средней"

# Recorded price relative to the current price.
PRICE_HIGHER = "Увеличение цены"
PRICE_LOWER = "Уменьшение цены"
PRICE_SAME = "Цена не изменилась"
