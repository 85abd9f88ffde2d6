"""Declared schemas of the delivered trip files and their column orders."""

from __future__ import annotations

# Green trip files, in file order.
GREEN_SCHEMA = (
    "VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double")

# Yellow trip files, in file order.
YELLOW_SCHEMA = (
    "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID string, store_and_fwd_flag string, "
    "PULocationID string, DOLocationID string, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double")


def column_names(schema: str) -> list[str]:
    """Column names of a DDL schema string, in order."""
    return [part.strip().split()[0] for part in schema.split(",")]


GREEN_COLUMNS = column_names(GREEN_SCHEMA)
YELLOW_COLUMNS = column_names(YELLOW_SCHEMA)
