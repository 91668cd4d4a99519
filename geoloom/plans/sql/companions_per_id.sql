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
, pr AS (
  SELECT a.person_id AS person_id, b.person_id AS other_id, a.t AS t,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS dist_m
  FROM pts a JOIN pts b ON a.hit_id <> b.hit_id AND a.person_id <> b.person_id AND abs(a.t - b.t) <= 60)
SELECT person_id, other_id, count(*), min(t) FROM pr WHERE dist_m <= 100 GROUP BY person_id, other_id
