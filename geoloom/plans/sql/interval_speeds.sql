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
SELECT b.entity_id, b.trip_start, b.seq, 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS dist_m, b.t_start - a.t_start AS dt_s,
  CASE WHEN b.t_start <> a.t_start THEN 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) / (b.t_start - a.t_start) END
FROM pt a JOIN pt b ON a.entity_id = b.entity_id AND a.trip_start = b.trip_start AND b.seq = a.seq + 1
