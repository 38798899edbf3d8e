"""Schema definitions for the input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(32, 2)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(table_schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column name to data type."""
    return {field.name: field.dataType for field in table_schema}


def extend_schema(base_schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema that applies ``columns`` to ``base_schema``, overriding types or appending new columns."""
    return schema(**(get_column_types(base_schema) | columns))


def _text_columns(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


STAMP_COLUMN = "year_stamp_holo_dc"
ITEM_COLUMNS = ("brand", "model", "sub_model", "size", "color", "hardware", "material")

BRONZE_CONTRACT = schema(
    contract_num=TEXT,
    transaction_date=TIMESTAMP_NTZ,
    form_id=BIGINT,
    **_text_columns(
        *ITEM_COLUMNS, "picture_url", "condition", STAMP_COLUMN, "product_year"
    ),
    estimate_amount=INT,
    actual_price=INT,
)
SOURCE_CONTRACT = extend_schema(BRONZE_CONTRACT, status=INT, actualprice_status=INT)
STAGED_CONTRACT = extend_schema(
    BRONZE_CONTRACT, estimate_amount=BIGINT, actual_price=BIGINT
)

_PRICING_FEATURES = {
    **_text_columns("condition", "product_year"),
    "estimate_amount": BIGINT,
    **_text_columns("color_segment", "year_letter", "product_year_segment"),
    "condition_score": DOUBLE,
    "condition_segment": TEXT,
}
PRICING_MART = schema(
    contract_num=TEXT,
    transaction_date=DATE,
    form_id=BIGINT,
    **_text_columns(*ITEM_COLUMNS, "picture_url"),
    **_PRICING_FEATURES,
)

LOAN_FORM = schema(
    form_id=BIGINT,
    transaction_date=TIMESTAMP,
    **_text_columns(
        "contract_num", "data_source", "jewelry_type", "type", *ITEM_COLUMNS
    ),
    **_text_columns(
        "code", STAMP_COLUMN, "product_year", "condition", "accessory", "accessory_info"
    ),
    duration=SMALLINT,
    estimate_amount=MONEY,
    received_amount=MONEY,
    picture_url=TEXT,
    status=SMALLINT,
    editor=TEXT,
    updated_at=TIMESTAMP_NTZ,
    actual_price=INT,
    actualprice_status=SMALLINT,
    actualprice_editor=TEXT,
    used_price=SMALLINT,
    **_text_columns("condition_backup", "year_letter"),
)
LEGACY_SILVER = schema(
    contract_num=TEXT,
    form_id=BIGINT,
    **_text_columns(*ITEM_COLUMNS, "condition", STAMP_COLUMN, "product_year"),
    estimate_amount=BIGINT,
    actual_price=INT,
)
LEGACY_GOLD = schema(
    contract_num=TEXT,
    form_id=BIGINT,
    **_text_columns(*ITEM_COLUMNS),
    **_PRICING_FEATURES,
)

# Maps each feed column to its key in the report service's payload.
FEED_KEYS = {
    "contract_no": "เลขที่สัญญา",
    "contract_type": "ประเภทสัญญา",
    "item_type": "ประเภท",
    "brand": "ยี่ห้อ",
    "model": "รุ่น",
    "size": "ขนาด",
    "color": "สี",
    "hardware": "ฮาร์ดแวร์",
    "material": "วัสดุ",
    "year": "ปี",
    "holodc": "holodc",
    "first_name": "ชื่อ",
    "last_name": "นามสกุล",
    "approved_amount": "วงเงินอนุมัติ",
    "transfer_date": "วันที่โอน",
    "promo_code": "โปรโมชั่นโค้ด",
    "details": "รายละเอียด",
    "image_url": "รูปภาพ",
}
FEED_RESPONSE = schema(
    response_id=BIGINT,
    fetched_at=TIMESTAMP,
    range_start=DATE,
    range_end=DATE,
    body=TEXT,
)
FEED_ROW = schema(
    arrival_id=BIGINT, pull_id=BIGINT, pulled_at=TIMESTAMP, **_text_columns(*FEED_KEYS)
)
FEED_CONTRACT = extend_schema(
    schema(**_text_columns(*FEED_KEYS)),
    approved_amount=DOUBLE,
    transfer_date=DATE,
    ingested_at=TIMESTAMP,
)

CONTRACT_FILE = schema(file_id=BIGINT, file_name=TEXT, content=TEXT)
SYNC_REQUEST = schema(request_id=BIGINT, requested_at=TIMESTAMP, form_id=BIGINT)
COLOR_PALETTE = schema(brand=TEXT, color=TEXT, color_segment=TEXT)
YEAR_CODE = schema(shape_type=TEXT, letter=TEXT, year=INT)
MAPPING_DOCUMENT = schema(document_id=BIGINT, kind=TEXT, body=TEXT)
