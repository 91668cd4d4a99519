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
SELECT entity_id, trip_start, count(*), min(lon), min(lat), max(lon), max(lat),
  min(t_start) FILTER (WHERE seq = 0), max(t_end) FILTER (WHERE seq = n - 1),
  (min(lon) + max(lon)) / 2, (min(lat) + max(lat)) / 2,
  (min(t_start) FILTER (WHERE seq = 0) + max(t_end) FILTER (WHERE seq = n - 1)) / 2.0
FROM (SELECT *, count(*) OVER (PARTITION BY entity_id, trip_start) AS n FROM pt) GROUP BY entity_id, trip_start
