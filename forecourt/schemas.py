"""Table schemas and warehouse column constraints."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(18, 0)
DATE = DateType()
TIMESTAMP = TimestampNTZType()
STRING_ARRAY = ArrayType(STRING)


def layout(names: str, **column_types: DataType) -> StructType:
    """Build a schema from the space-separated ``names``, in order. Columns not in ``column_types`` are strings."""
    unknown_columns = set(column_types) - set(names.split())
    if unknown_columns:
        raise ValueError(
            f"types given for columns that are not listed: {sorted(unknown_columns)}"
        )
    return StructType(
        [StructField(name, column_types.get(name, STRING)) for name in names.split()]
    )


SEARCH_SOURCES = layout(
    "source_id url_template first_page last_page",
    source_id=LONG,
    first_page=INT,
    last_page=INT,
)
STATE_REGIONS = layout("state region")
LIST_PAGES = layout(
    "page_id source_id url fetched_at html",
    page_id=LONG,
    source_id=LONG,
    fetched_at=TIMESTAMP,
)
DETAIL_PAGES = layout(
    "fetch_id url fetched_at html", fetch_id=LONG, fetched_at=TIMESTAMP
)

CSV_DROPS = layout(
    "file_id file_path landed_at content", file_id=LONG, landed_at=TIMESTAMP
)
CSV_LISTING = layout(
    "listing_id title installment year variant mileage transmission location state listing_image price url image",
    image=STRING_ARRAY,
)

RAW_LISTING = layout(
    "model title year color mileage price seller location state url image listing_id installment variant transmission",
    image=STRING_ARRAY,
)
LAKE_LISTINGS = StructType(
    [*layout("file_path landed_at", landed_at=TIMESTAMP), *RAW_LISTING]
)

_SINK_COLUMNS = (
    "listing_id car_model title price variant transmission installment year mileage color location state url image "
    "extracted_date"
)
DAILY_SINK = layout(_SINK_COLUMNS, year=INT, extracted_date=TIMESTAMP)
TYPED_STAGING = layout(
    f"{_SINK_COLUMNS} processing_date",
    price=LONG,
    installment=LONG,
    year=INT,
    mileage=LONG,
    extracted_date=TIMESTAMP,
    processing_date=TIMESTAMP,
)
STAGING = layout(
    "listing_id title installment year variant mileage transmission color location state listing_image price url "
    "image car_model processing_date",
    processing_date=TIMESTAMP,
)
SOURCED_STAGING = StructType([*STAGING, *layout("source_id", source_id=LONG)])
LOADED_FILES = layout("file_path part source_id", source_id=LONG)
PROD = layout(
    "listing_id dim_car_model fct_price fct_installment fct_year fct_mileage dim_color dim_location dim_state url "
    "image dim_processing_date",
    fct_price=DECIMAL,
    fct_installment=DECIMAL,
    fct_year=INT,
    fct_mileage=DECIMAL,
    dim_processing_date=DATE,
)
PROD_EXTRACTS = layout(
    "listing_id dim_car_model fct_price dim_variant dim_transmission fct_installment fct_year fct_mileage dim_color "
    "dim_location dim_state url dim_extracted_date dim_processing_date",
    fct_price=DECIMAL,
    fct_installment=DECIMAL,
    fct_year=INT,
    fct_mileage=DECIMAL,
    dim_extracted_date=TIMESTAMP,
    dim_processing_date=TIMESTAMP,
)
RECENT_LISTINGS = layout(
    "listing_id car_model price extracted_date", price=DECIMAL, extracted_date=DATE
)
LISTING_IMAGES = layout("listing_id image_url")
AUDIT = layout(
    "batch_id job_name processed_time status row_count",
    processed_time=TIMESTAMP,
    row_count=DECIMAL,
)
QUARANTINE = layout("reason file_path record")

# Required columns and maximum string lengths for the staging table.
STAGING_REQUIRED = ("state", "listing_image", "price", "url", "car_model")
STAGING_LENGTHS = {
    "listing_id": 255,
    "title": 255,
    "installment": 60,
    "year": 255,
    "variant": 50,
    "mileage": 255,
    "transmission": 50,
    "color": 50,
    "location": 255,
    "state": 255,
    "listing_image": 255,
    "price": 255,
    "url": 255,
    "car_model": 50,
}

# Maximum string lengths in production, keyed by the source column in staging.
PROD_LENGTHS = {
    "listing_id": 255,
    "car_model": 20,
    "color": 20,
    "location": 80,
    "state": 80,
    "url": 80,
}
EXTRACT_LENGTHS = PROD_LENGTHS | {
    "listing_id": 20,
    "state": 20,
    "variant": 80,
    "transmission": 80,
}
IMAGE_URL_LENGTH = 255

# Batch statuses in ascending order of precedence, and jobs in execution order.
STATUSES = PENDING, FAILED, SUCCESS = ("Pending", "Failed", "Success")
JOB_ORDER = ("extract", "load_sink", "load_staging", "load_prod", "snapshot")
