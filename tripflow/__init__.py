"""tripflow: a Spark lakehouse for vehicle trip records.

Raw trips of several fleets are cleaned into one partitioned Silver table
with zone names; Gold tables, quality reports and model features are derived
from it; a Structured Streaming job applies the same cleaning to arriving
files; boosted-tree models answer what-if fare questions for whole tables of
requests.
"""
