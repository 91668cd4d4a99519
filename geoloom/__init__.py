"""geoloom: spatio-temporal analytics as composable Spark DataFrame jobs.

Located, timestamped records (sightings, events, GPS trajectories, taxi trips,
camera passages) are cleaned into flat tables, allocated to regions, time slots
and space-time cells, and summarised into features such as flow, speed,
transitions, stay points, companions and clusters.  Every step is a plain
function from DataFrames to a DataFrame, so Catalyst sees one lazy plan.
"""

__all__ = ["session"]
