WITH rows AS (
  SELECT DISTINCT points, d FROM std_trajectories
), kept AS (
  SELECT trim(d) AS entity_id,
         list_filter(points, lambda p: p.lon IS NOT NULL AND p.lat IS NOT NULL AND isfinite(p.lon) AND isfinite(p.lat)
                     AND p.t IS NOT NULL AND len(p.t) BETWEEN 1 AND 2
                     AND list_count(p.t) = len(p.t) AND p.t[len(p.t)] >= p.t[1]) AS pts
  FROM rows
), trips AS (
  SELECT entity_id, pts[1].t[1] AS trip_start, pts FROM kept WHERE len(pts) >= 2
), pt AS (
  SELECT entity_id, trip_start, CAST(i - 1 AS INTEGER) AS seq, pts[i].lon AS lon, pts[i].lat AS lat,
         pts[i].t[1] AS t_start, pts[i].t[len(pts[i].t)] AS t_end, pts[i].v AS v
  FROM trips, range(1, len(pts) + 1) r(i)
)
, c AS (SELECT *, CAST(floor((round(lon * 1000000) - 10000000) / 20000) AS BIGINT) AS gx,
   CAST(floor((round(lat * 1000000) - 44000000) / 20000) AS BIGINT) AS gy,
   CAST(floor((t_start - 1740787200) / 3600) AS BIGINT) AS h FROM pt),
s AS (SELECT a.gx AS ax, a.gy AS ay, a.h AS ah, b.gx AS bx, b.gy AS b_y, b.h AS bh FROM c a JOIN c b
   ON a.entity_id = b.entity_id AND a.trip_start = b.trip_start AND b.seq = a.seq + 1),
e AS (SELECT ax AS gx, ay AS gy, ah AS hour, 'stay' AS kind FROM s WHERE ax = bx AND ay = b_y AND ah = bh
   UNION ALL SELECT ax, ay, ah, 'out' FROM s WHERE NOT (ax = bx AND ay = b_y AND ah = bh)
   UNION ALL SELECT bx, b_y, bh, 'in' FROM s WHERE NOT (ax = bx AND ay = b_y AND ah = bh))
SELECT gx, gy, hour, kind, count(*) FROM e GROUP BY ALL
