-- uses: sweep_contents, placed_gates, local_store_job
SELECT sweep_id, object_key AS source_key, v.station, group_name,
       CASE WHEN sweep_id IN (SELECT sweep_id FROM placed_gates) THEN 'cartesian'
            WHEN n_rays > 0 THEN 'polar' ELSE 'metadata' END AS route,
       coalesce(moments, []) AS data_variables, latitude AS radar_lat, longitude AS radar_lon, location_defaulted,
       altitude
FROM radar_sweeps JOIN radar_volumes v USING (volume_id) JOIN local_store_job USING (volume_id)
     LEFT JOIN sweep_contents USING (sweep_id)
