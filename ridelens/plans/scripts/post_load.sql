-- Add the row-hash column, fill it where missing as a new table version,
-- and lay the result out for hash lookups (bucketed and sorted by hash).
BEGIN
  ALTER TABLE ${events} ADD COLUMNS (col_hash STRING);
  CREATE TABLE ${hashed} USING parquet LOCATION '${hashed_path}' AS
    SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name,
           received_at, created_at,
           coalesce(col_hash, ${row_hash}(anonymous_id, business_zoned, context_app_version, context_device_id,
                                          context_os_name, event_name, received_at, created_at)) AS col_hash
    FROM ${events};
  CREATE TABLE ${lookup} USING parquet
    CLUSTERED BY (col_hash) SORTED BY (col_hash) INTO ${buckets} BUCKETS
    LOCATION '${lookup_path}' AS
    SELECT * FROM ${hashed};
END
