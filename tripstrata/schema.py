"""Names and declared column types shared by all layers."""

DATASET_NAME = "taxi_data.parquet"
PROCESSED_AT_COLUMN = "etl_processed_at"
FARE_PER_MILE_COLUMN = "Fare per mile"

# Schema of a source trip file, in file order.
TRIP_FILE_TYPES = {
    "trip_id": "bigint",
    "vendor_id": "bigint",
    "cab_id": "bigint",
    "pickup_at": "timestamp_ntz",
    "dropoff_at": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_zone_id": "bigint",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "dropoff_zone_id": "bigint",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "tax_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "surcharge": "double",
    "total_amount": "double",
}

# Schema of an ingested trip record: the trip file columns plus two metadata columns added on receipt.
TRIP_RECORD_TYPES = {
    "record_id": "bigint",
    **TRIP_FILE_TYPES,
    "received_at": "timestamp_ntz",
}

# Schema of a source rider feedback file.
FEEDBACK_TYPES = {
    "feedback_id": "bigint",
    "trip_id": "bigint",
    "sent_on": "date",
    "rating": "int",
    "wants_reply": "boolean",
    "comment_text": "string",
}
