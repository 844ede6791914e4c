-- uses: local_store_job
(SELECT DISTINCT ON (station) * FROM local_store_job ORDER BY volume_ts DESC, volume_id DESC)
UNION ALL BY NAME
SELECT station, if(isfinite(s.latitude), s.latitude, 40) AS latitude,
       if(isfinite(s.longitude), s.longitude, -96) AS longitude,
       NOT coalesce(isfinite(s.latitude) AND isfinite(s.longitude), false) AS location_defaulted, altitude,
       nullif(instrument_type, '') AS instrument_type, nullif(platform_type, '') AS platform_type
FROM radar_sites s ANTI JOIN radar_volumes USING (station)
