"""What the loaders take and what they reject, on made-up lines and hits."""

from __future__ import annotations

from geoloom.plans import sightings


def test_sightings(spark, scratch):
    good = ("P1", "44.1", "10.1", "1740787200")
    hits = {
        "a": (" P1\t", " 44.1\n", "1.01e1", " 1740787200 "), "b": ("\t", *good[1:]), "c": (None, "x", "10.1", "1"), "d": ("P1", "44.1d", "10.1", "1"),
        "e": ("P1", "NaN", "10.1", "1"), "f": ("P1", "44.1", "", "1"), "g": ("P1", "44.1", "10.1", "1.5"), "h": ("P1", "44.1", "10.1", None),
        "i": ("P1", "10.1", "44.1", "1"), "j": ("P1", "44.1", "0", "1"), "k": ("P1", "44.3", "10.4", "1"), "l": ("P1", "1e999", "10.1", "1"),
    }
    rows = [(k, "sighting-1", dict(zip(("zjhm", "dqwd", "dqjd", "gxsj"), v))) for k, v in hits.items()]
    rows += [rows[0], rows[3], ("v", "vehicle-pass-1", {"zjhm": "P1"})]
    source = "zjhm string, dqwd string, dqjd string, gxsj string, vehicleId string, timestamp1 string, timeStamp1 string"
    spark.conf.set("spark.sql.caseSensitive", "true")
    spark.createDataFrame(rows, f"_id string, _index string, _source struct<{source.replace(' string', ': string')}>").write.parquet(f"{scratch}/search_hits.parquet")
    kept = {r.hit_id: tuple(r)[1:] for r in sightings.sighting_ingest(spark, scratch).collect()}
    assert kept == {"a": ("P1", 10.1, 44.1, 1740787200), "k": ("P1", 10.4, 44.3, 1)}
    rejected = sightings.rejected_sightings(spark, scratch).collect()
    assert sorted((r.hit_id, r.reason) for r in rejected) == [
        ("b", "person"), ("c", "person"), ("d", "latitude"), ("e", "latitude"), ("f", "longitude"), ("g", "time"), ("h", "time"),
        ("i", "outside"), ("j", "outside"), ("l", "latitude")]
    assert all((r.zjhm, r.dqwd, r.dqjd, r.gxsj) == hits[r.hit_id] for r in rejected)
