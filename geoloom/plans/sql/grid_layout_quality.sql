WITH raw AS (
  SELECT _id AS hit_id, trim(_source.zjhm) AS person_id,
         TRY_CAST(_source.dqjd AS DOUBLE) AS lon, TRY_CAST(_source.dqwd AS DOUBLE) AS lat,
         TRY_CAST(_source.gxsj AS BIGINT) AS t
  FROM search_hits
  WHERE starts_with(_index, 'sighting')
), pts AS (
  SELECT DISTINCT ON (hit_id) hit_id, person_id, lon, lat, t
  FROM raw
  WHERE person_id IS NOT NULL AND person_id <> '' AND t IS NOT NULL
    AND lon BETWEEN 10.0 AND 10.4 AND lat BETWEEN 44.0 AND 44.3
)
, g AS (SELECT *, floor((t - 1740787200) / 259200) AS band,
  floor((round(lon * 1000000) - 10000000) / 50000) AS gx, floor((round(lat * 1000000) - 44000000) / 50000) AS gy FROM pts),
b AS (SELECT count(*) AS n, (max(lon) - min(lon)) * (max(lat) - min(lat)) * (max(t) - min(t)) AS v FROM g GROUP BY band, gx, gy),
tot AS (SELECT (max(lon) - min(lon)) * (max(lat) - min(lat)) * (max(t) - min(t)) AS v FROM pts)
SELECT count(*), avg(n), var_pop(n), stddev_pop(n) / avg(n),
       CASE WHEN (SELECT v FROM tot) > 0 THEN sum(b.v) / (SELECT v FROM tot) END FROM b
