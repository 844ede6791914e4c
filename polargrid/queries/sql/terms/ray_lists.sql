-- uses: rays
SELECT sweep_id, ray_idx, unnest(['DBZH', 'RHOHV', 'ZDR', 'PHIDP', 'VRADH', 'CCORH']) AS moment,
       unnest([dbzh, rhohv, zdr, phidp, vradh, ccorh]) AS readings
FROM rays
