SELECT strftime(make_timestamp(epoch_us(ingest_ts)), '%Y-%m-%d %H') AS bucket,
       'WaterSensor{id=''' || id || ''', ts=' || CAST(ts_ms AS VARCHAR) || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || '}' AS line
FROM readings
