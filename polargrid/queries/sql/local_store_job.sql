SELECT volume_id, station, volume_ts, volume_number, times[1] AS coverage_start, times[2] AS coverage_end,
       if(isfinite(s.latitude), s.latitude, 40) AS latitude, if(isfinite(s.longitude), s.longitude, -96) AS longitude,
       NOT coalesce(isfinite(s.latitude) AND isfinite(s.longitude), false) AS location_defaulted, altitude,
       nullif(instrument_type, '') AS instrument_type, nullif(platform_type, '') AS platform_type
FROM (
    SELECT *, list_transform([time_coverage_start, time_coverage_end], lambda t:
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND t NOT LIKE '0000%'
             THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END) AS times
    FROM radar_volumes
) LEFT JOIN radar_sites s USING (station)
