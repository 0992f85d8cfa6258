"""Table schemas and value ranges. All times are epoch seconds, UTC."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate the schemas in ``parts`` and append the named ``columns``."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


HARDWARE_COLUMNS = ("cpuRequest", "memoryRequest", "storageRequest", "bandwidthRequest")
CAPACITY_COLUMNS = (*HARDWARE_COLUMNS, "duration")
OFFER_COLUMNS = (*CAPACITY_COLUMNS, "minPrice")
NUMERIC_COLUMNS = (*OFFER_COLUMNS, "status", "createdAt")
VALUE_COLUMNS = ("dproc", *NUMERIC_COLUMNS)

# Bit width of each unsigned source field. Status is wider at the source but must fit a bigint.
SOURCE_BITS = {
    "cpuRequest": 8,
    "memoryRequest": 8,
    "storageRequest": 8,
    "bandwidthRequest": 8,
    "duration": 16,
    "minPrice": 8,
    "status": 63,
    "createdAt": 32,
}

# (min, max) of each column in a narrow-typed store: unsigned bytes and a signed 32-bit int.
NARROW_RANGES = {
    "cpuRequest": (0, 255),
    "memoryRequest": (0, 255),
    "storageRequest": (0, 255),
    "bandwidthRequest": (0, 255),
    "duration": (0, 255),
    "minPrice": (0, 255),
    "status": (0, 255),
    "createdAt": (-2147483648, 2147483647),
}

OFFER_SCHEMA = build_schema(**dict.fromkeys(OFFER_COLUMNS, INT))
REQUEST_ID_SCHEMA = build_schema(dpRequestId=LONG)
RECORD_SCHEMA = build_schema(
    build_schema(REQUEST_ID_SCHEMA, dproc=TEXT),
    OFFER_SCHEMA,
    status=LONG,
    createdAt=LONG,
)

LEDGER_SCHEMA = build_schema(RECORD_SCHEMA, block_number=LONG)
FEED_SCHEMA = build_schema(RECORD_SCHEMA, local_created_at=LONG)
REQUESTS_SCHEMA = build_schema(build_schema(id=LONG), FEED_SCHEMA)
NODES_SCHEMA = build_schema(REQUESTS_SCHEMA, updated_at=LONG, nodes_count=LONG)
REPORT_SCHEMA = build_schema(
    build_schema(id=LONG, dpRequestId=LONG, dproc=TEXT),
    OFFER_SCHEMA,
    status=LONG,
    createdAt=TEXT,
    updated_at=TEXT,
)

PAYLOADS_SCHEMA = build_schema(REQUEST_ID_SCHEMA, payload=TEXT)
PAYLOAD_QUARANTINE_SCHEMA = build_schema(PAYLOADS_SCHEMA, error=TEXT)
FEED_QUARANTINE_SCHEMA = build_schema(FEED_SCHEMA, bad_columns=ArrayType(TEXT))

FETCH_CALLS_SCHEMA = build_schema(
    call_id=LONG,
    dpRequestId=LONG,
    run_no=LONG,
    called_at=LONG,
    elapsed_ms=INT,
    error=TEXT,
)
FETCH_OUTCOMES_SCHEMA = build_schema(
    REQUEST_ID_SCHEMA, run_no=LONG, outcome=TEXT, attempts=INT, error=TEXT
)
FETCH_RESULTS_SCHEMA = build_schema(RECORD_SCHEMA, attempts=INT, error=TEXT)
DEAD_LETTERS_SCHEMA = build_schema(
    REQUEST_ID_SCHEMA, run_at=LONG, sync_pass=TEXT, attempts=INT, error=TEXT
)

ID_RANGES_SCHEMA = build_schema(first_id=LONG, last_id=LONG, missing=LONG)
ID_LOOKUPS_SCHEMA = build_schema(lookup_no=LONG, wanted_id=LONG)
CHAIN_HEADS_SCHEMA = build_schema(
    poll_id=LONG, polled_at=LONG, block_number=LONG, block_time=LONG
)
