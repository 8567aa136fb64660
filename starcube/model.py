"""Definitions of the sales star schema and the raw and staged schemas that feed it."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose members each have a surrogate id and a natural key."""

    name: str
    key: tuple[str, ...]
    key_type: str
    max_length: int | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def schema(self) -> str:
        return ", ".join(
            [f"{self.id} bigint", *(f"{name} {self.key_type}" for name in self.key)]
        )


DATE = Dimension("date", ("sale_date",), "date")
TYPE = Dimension("type", ("type_name",), "string", max_length=20)
REGION = Dimension("region", ("region_name",), "string", max_length=50)
CITY = Dimension("city", ("city_name",), "string", max_length=50)
# These two dimensions are each keyed on three volume columns, so they grow with the fact table.
PRODUCT = Dimension(
    "product", ("plu_code_4046", "plu_code_4225", "plu_code_4770"), "bigint"
)
BAGS = Dimension("bags", ("small_bags", "large_bags", "xlarge_bags"), "bigint")

REQUIRED_DIMENSIONS = (DATE, PRODUCT, TYPE, REGION, BAGS)
DIMENSIONS = (*REQUIRED_DIMENSIONS, CITY)
REQUIRED_IDS = tuple(dimension.id for dimension in REQUIRED_DIMENSIONS)
REQUIRED_KEYS = (*DATE.key, *TYPE.key, *REGION.key, *PRODUCT.key, *BAGS.key)

MEASURES = ("average_price", "total_volume")
MEASURE_TYPE = "decimal(10,2)"
SUM_TYPE = "decimal(20,2)"
MEAN_TYPE = "decimal(14,6)"

FACT_TABLE = "fact_sales"
FACT_IDS = ("sale_id", *REQUIRED_IDS, CITY.id)
FACT_COLUMNS = (*FACT_IDS, *MEASURES)
FACT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in FACT_IDS),
        *(f"{name} {MEASURE_TYPE}" for name in MEASURES),
    ]
)

VOLUME_COLUMNS = ("total_volume", *PRODUCT.key, "total_bags", *BAGS.key)

# Maps each raw column to its header in the source extract.
EXTRACT_HEADERS = {
    "row_no": "",
    "sale_date": "Date",
    "average_price": "AveragePrice",
    "total_volume": "Total Volume",
    "plu_code_4046": "4046",
    "plu_code_4225": "4225",
    "plu_code_4770": "4770",
    "total_bags": "Total Bags",
    "small_bags": "Small Bags",
    "large_bags": "Large Bags",
    "xlarge_bags": "XLarge Bags",
    "type_name": "type",
    "sale_year": "year",
    "region_name": "region",
}
RAW_COLUMNS = tuple(EXTRACT_HEADERS)
RAW_NUMERIC_COLUMNS = ("average_price", *VOLUME_COLUMNS)
RAW_SCHEMA = ", ".join(
    [
        "row_no bigint, sale_date string",
        *(f"{name} double" for name in RAW_NUMERIC_COLUMNS),
        "type_name string, sale_year int, region_name string",
    ]
)

STAGED_TYPES = {
    "sale_date": "date",
    "average_price": "double",
    **dict.fromkeys(VOLUME_COLUMNS, "bigint"),
    "sale_year": "int",
    "region_name": "string",
    "type_encoded": "int",
}
STAGED_FIELDS = tuple(STAGED_TYPES)
STAGED_HEADERS = {name: EXTRACT_HEADERS.get(name, name) for name in STAGED_FIELDS}

# Staged rows pending load: batch metadata, the staged fields as strings and an optional city.
BATCH_TYPES = {
    "batch_id": "bigint",
    "staged_at": "timestamp_ntz",
    **dict.fromkeys((*STAGED_FIELDS, "city_name"), "string"),
}
BATCH_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in BATCH_TYPES.items())

# The year filtered out during cleaning, and the codes of the two standard types.
EXCLUDED_YEAR = 2015
TYPE_CODES = {"conventional": 0, "organic": 1}
CONVENTIONAL = str(TYPE_CODES["conventional"])
ORGANIC = str(TYPE_CODES["organic"])
