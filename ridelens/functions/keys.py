"""Entity keys and the total order of an entity's events.

An entity is one install id on one device, compared lower-cased.  NULL ids are
a value of their own, so all rows with a NULL id form one entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ridelens.schema import EVENT_COLUMNS

USER_KEY = "anonymous_key"
DEVICE_KEY = "device_key"
# Internal, never-NULL encodings of the keys, safe for equi-joins and hashing:
# a present value becomes '#' + value and NULL becomes ''.
ENC_USER = "_ek_user"
ENC_DEVICE = "_ek_device"


def encode_key(col: Column) -> Column:
    """Map a nullable key to a non-NULL string so that NULL joins as a value."""
    return F.coalesce(F.concat(F.lit("#"), col), F.lit(""))


def entity_keys(df: DataFrame, user_col: str = "anonymous_id", device_col: str = "context_device_id") -> DataFrame:
    """Add the lower-cased keys once, so every later window and join shares them."""
    return df.withColumns(
        {
            USER_KEY: F.lower(F.col(user_col)),
            DEVICE_KEY: F.lower(F.col(device_col)),
        }
    )


def encoded_keys(df: DataFrame) -> DataFrame:
    """Add the non-NULL key encodings used to partition and join by entity."""
    return df.withColumns(
        {ENC_USER: encode_key(F.col(USER_KEY)), ENC_DEVICE: encode_key(F.col(DEVICE_KEY))}
    )


def entity_order(df: DataFrame, ts: str = "created_at", tiebreak: list[str] | None = None) -> list[str]:
    """Ordering columns of an entity's rows: event time, then the tiebreak.

    The default tiebreak is ``received_at`` followed by the remaining event
    columns in table order, which makes the order total up to exact repeats.
    """
    if tiebreak is None:
        tiebreak = [c for c in ["received_at"] + EVENT_COLUMNS if c != ts and c in df.columns]
        tiebreak = list(dict.fromkeys(tiebreak))
    return [ts] + [c for c in tiebreak if c != ts]
