"""Generate synthetic agency tables of any size for load testing.

Every value is derived from a hash of the seed, the column and the row id. The output is therefore
deterministic regardless of partition count or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics import defaults
from estate_analytics.sources.schemas import conform_schema
from estate_analytics.vocabulary import APARTMENTS, FLAT, HOUSE, ROOM_TYPES

RATINGS_PER_LISTING = 5
SALES_PER_LISTING = 3
MAX_ROOMS = 8
ROWS_PER_TASK = 5_000_000

# Names and id offsets for each lookup table; ids start at offset + 1. The id ranges are disjoint so
# that the tables can be unioned.
LOOKUP_NAMES = {
    "types": (FLAT, HOUSE, APARTMENTS),
    "districts": (
        defaults.HOME_DISTRICT,
        defaults.OTHER_DISTRICT,
        "Сосновка",
        "Заречье",
    ),
    "materials": (defaults.MATERIAL, "кирпич"),
    "criteria": (
        defaults.CRITERION,
        "транспорт",
        "тишина",
        "парковка",
        "планировка",
        "освещение",
    ),
}
ID_OFFSETS = {"types": 0, "districts": 100, "materials": 200, "criteria": 300}

# All people, streets and phone numbers here are fictitious.
REALTORS = (
    (defaults.SURNAME, "Тимур", "Захарович", "70000000001"),
    ("Остролесова", "Агата", "Львовна", "70000000002"),
    ("Ярмолец", "Глеб", "Родионович", "70000000003"),
    ("Зимородова", "Майя", "Тихоновна", "70000000004"),
    ("Луговец", "Макар", "Фёдорович", "70000000005"),
)
STREETS_BY_DISTRICT = (
    ("Вересковая", "Луговая", "Полевая"),
    ("Ольховая", "Береговая", "Мельничная"),
    ("Сосновая", "Лесная", "Дачная"),
    ("Речная", "Паромная", "Мостовая"),
)
DESCRIPTION_ADJECTIVES = ("светлый", "тихий", "просторный", "старый", "новый", "тесный")
DESCRIPTION_NOUNS = ("балкон", "подъезд", "коридор", "сквер", "гараж", "фасад")


class _UniformSampler:
    """Deterministic, hash-based uniform sampling for the rows of one table."""

    def __init__(self, seed: int, table: str, row_key: Sequence[str] = ("id",)):
        self._seed = seed
        self._table = table
        self._row_key = row_key

    def between(self, name: str, low: int, high: int) -> Column:
        """Sample an integer from low to high, inclusive. Each name gives an independent sample."""
        row_hash = F.xxhash64(
            F.lit(f"{self._seed}/{self._table}/{name}"), *self._row_key
        )
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def one_of(self, name: str, choices: Sequence[str]) -> Column:
        return F.lit(list(choices))[self.between(name, 0, len(choices) - 1)]

    def id_in(self, table: str) -> Column:
        return self.between(table, 1, len(LOOKUP_NAMES[table])) + ID_OFFSETS[table]

    def day(self) -> Column:
        ranges = {"year": (2010, 2022), "month": (1, 12), "day": (1, 28)}
        return F.make_date(
            *[
                self.between(part, *bounds).cast("int")
                for part, bounds in ranges.items()
            ]
        )


def _ids(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions)


def generate_listings(spark: SparkSession, listings: int, seed: int) -> DataFrame:
    """Generate listings whose asking price increases with room count, type id and area."""
    sampler = _UniformSampler(seed, "listings")
    listings_df = _ids(spark, listings).withColumns(
        {
            "district_id": sampler.id_in("districts"),
            "type_id": sampler.id_in("types"),
            "material_id": sampler.id_in("materials"),
            "floor": sampler.between("floor", 1, 10),
            "rooms": sampler.between("rooms", 1, 4),
            "square": sampler.between("square", 10, 120),
            "status": sampler.between("status", 0, 1) == 1,
            "date": sampler.day(),
        }
    )
    streets = F.array(
        *[
            sampler.one_of("street", district_streets)
            for district_streets in STREETS_BY_DISTRICT
        ]
    )
    address = F.concat(
        streets[F.col("district_id") - ID_OFFSETS["districts"] - 1],
        F.lit(", дом "),
        sampler.between("house", 1, 16).cast("string"),
        F.lit(", кв "),
        sampler.between("door", 1, 25).cast("string"),
    )
    price_millions = (
        (2 * F.col("rooms") + 6) * (1 + F.col("type_id") / 10) * F.col("square") / 65
    )
    derived_columns = {
        "address": address,
        "cost": F.floor(price_millions * 1_000_000)
        + 1_000 * sampler.between("premium", 1, 100),
        "description": F.concat_ws(
            " ",
            sampler.one_of("quality", DESCRIPTION_ADJECTIVES),
            sampler.one_of("feature", DESCRIPTION_NOUNS),
        ),
    }
    return conform_schema(listings_df.withColumns(derived_columns), "listings")


def generate_ratings(spark: SparkSession, listings: int, seed: int) -> DataFrame:
    """Generate integer ratings from 0 to 10, uniformly distributed over listings and criteria."""
    sampler = _UniformSampler(seed, "ratings")
    column_exprs = {
        "object_id": sampler.between("listing", 1, listings),
        "date": sampler.day(),
        "parameter_id": sampler.id_in("criteria"),
        "rate": sampler.between("rate", 0, 10),
    }
    return conform_schema(
        _ids(spark, RATINGS_PER_LISTING * listings).withColumns(column_exprs), "ratings"
    )


def generate_sales(spark: SparkSession, listings: int, seed: int) -> DataFrame:
    """Generate sales whose date and price are independent of the listing's."""
    sampler = _UniformSampler(seed, "deals")
    column_exprs = {
        "object_id": sampler.between("listing", 1, listings),
        "date": sampler.day(),
        "realtor_id": sampler.between("realtor", 1, len(REALTORS)),
        "cost": 1_000 * sampler.between("cost", 4_000, 49_999),
    }
    return conform_schema(
        _ids(spark, SALES_PER_LISTING * listings).withColumns(column_exprs), "deals"
    )


def generate_rooms(spark: SparkSession, listings: int, seed: int) -> DataFrame:
    """Generate one to eight rooms per listing. Their total area may exceed the listing's."""
    room_count = _UniformSampler(seed, "listing_rooms").between("count", 1, MAX_ROOMS)
    rooms_df = _ids(spark, listings).withColumn(
        "room", F.explode(F.sequence(F.lit(1), room_count))
    )
    sampler = _UniformSampler(seed, "listing_rooms", ("id", "room"))
    column_exprs = {
        "object_id": F.col("id"),
        "room_type_id": sampler.between("type", min(ROOM_TYPES), max(ROOM_TYPES)),
        "square": sampler.between("square", 5, 25),
    }
    return conform_schema(rooms_df.withColumns(column_exprs), "listing_rooms")


def generate_tables(
    spark: SparkSession, listings: int, seed: int
) -> dict[str, DataFrame]:
    """Generate all nine tables for the given number of listings."""
    if listings < 0:
        raise ValueError(f"The number of listings cannot be {listings}")
    lookup_tables = {
        table: _build_static_table(
            spark, table, ["name"], [(name,) for name in names], ID_OFFSETS[table]
        )
        for table, names in LOOKUP_NAMES.items()
    }
    return {
        **lookup_tables,
        "realtors": _build_static_table(
            spark, "realtors", ["s_name", "f_name", "t_name", "contacts"], REALTORS
        ),
        "listings": generate_listings(spark, listings, seed),
        "ratings": generate_ratings(spark, listings, seed),
        "deals": generate_sales(spark, listings, seed),
        "listing_rooms": generate_rooms(spark, listings, seed),
    }


def _build_static_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    rows: Sequence[Sequence[str]],
    id_offset: int = 0,
) -> DataFrame:
    row_index = F.col("id")
    column_exprs = {
        name: F.lit(list(values))[row_index]
        for name, values in zip(columns, zip(*rows))
    }
    index_df = spark.range(0, len(rows), numPartitions=1)
    return conform_schema(
        index_df.withColumns({**column_exprs, "id": row_index + id_offset + 1}), table
    )
