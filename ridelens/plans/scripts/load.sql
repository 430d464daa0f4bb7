-- Append the rows of the source view to the event table.
BEGIN
  INSERT INTO ${events}
  SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name,
         received_at, created_at
  FROM ${source};
END
