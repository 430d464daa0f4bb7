"""Schema of the stored event table and the constants every job shares."""

from pyspark.sql import types as T

# The eight columns of the stored event table, in table order.
EVENT_COLUMNS = [
    "anonymous_id",
    "business_zoned",
    "context_app_version",
    "context_device_id",
    "context_os_name",
    "event_name",
    "received_at",
    "created_at",
]

STRING_COLUMNS = EVENT_COLUMNS[:6]
TIME_COLUMNS = ["received_at", "created_at"]

EVENT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in STRING_COLUMNS]
    + [
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)

# Declared character limits of the text columns of the event table.
LENGTH_LIMITS = {
    "anonymous_id": 36,
    "business_zoned": 7,
    "context_app_version": 6,
    "context_device_id": 36,
    "context_os_name": 7,
    "event_name": 51,
}

# The event table as declared: what a row must be like to enter it.
EVENT_TABLE = T.StructType(
    [
        T.StructField(f.name, T.VarcharType(LENGTH_LIMITS[f.name]), f.nullable) if f.name in LENGTH_LIMITS else f
        for f in EVENT_SCHEMA
    ]
)

# Missing-value markers of delimited text that load as NULL (pandas' default set).
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Event names that mark a booked session when contained anywhere in event_name.
BOOKING_SUBSTRINGS = ("Ride Started", "Ride Done", "Rating Screen")
# Substring that counts a ride for the running ride count.
RIDE_DONE_SUBSTRING = "Ride Done"
# Substring of the rating screen event.
RATING_SUBSTRING = "Rating Screen"

# Exact event names used as milestones.
APP_OPENED = "Application Opened"
SCOOTER_SELECTED = "Scooter Selected"
RIDE_STARTED_OK = "Ride Started - Successful"
RIDE_STARTED_FAILED = "Ride Started - Failed"
RIDE_DONE_OK = "Ride Done - Successful"

# Inactivity gap, in whole minutes, that starts a new session.
SESSION_GAP_MINUTES = 15
