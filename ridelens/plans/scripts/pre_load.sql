-- Create the typed event table if it is absent.
BEGIN
  CREATE TABLE IF NOT EXISTS ${events} (
    anonymous_id VARCHAR(36),
    business_zoned VARCHAR(7),
    context_app_version VARCHAR(6),
    context_device_id VARCHAR(36),
    context_os_name VARCHAR(7),
    event_name VARCHAR(51),
    received_at TIMESTAMP_NTZ NOT NULL,
    created_at TIMESTAMP_NTZ NOT NULL
  ) USING parquet LOCATION '${events_path}';
END
