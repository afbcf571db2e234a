"""Schemas and the fixed rule parameters of the reports."""

from pyspark.sql import types as T

# The eight fields of a position report, in feed order.
REPORT_FIELDS = ["time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]

REPORT_SCHEMA = T.StructType([T.StructField(name, T.IntegerType(), True) for name in REPORT_FIELDS])

# Column order of the three enforcement reports.
SPEED_FINE_COLUMNS = ["time_s", "vid", "xway", "seg", "dir", "spd"]
AVG_SPEED_FINE_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
ACCIDENT_COLUMNS = ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]

# Rule parameters (defaults of the public functions).
SPEED_LIMIT_MPH = 90            # speed radar: fine above this speed
AVG_SPEED_LIMIT_MPH = 60        # average-speed control: fine above this mean
ZONE_FIRST_SEG = 52             # control zone, first segment (westbound exit)
ZONE_LAST_SEG = 56              # control zone, last segment (eastbound exit)
PASS_GAP_S = 30                 # a larger gap between reports starts a new pass
STOP_WINDOW_S = 120             # accident window length
STOP_SLIDE_S = 30               # accident window slide
ACCIDENT_REPORTS = 4            # zero-speed reports that make an accident
PLACEHOLDER_VID = 0             # sent by all unregistered transponders
EASTBOUND = 0
WESTBOUND = 1

# Documented field ranges, used by the collector quality check.
SPEED_RANGE = (0, 100)
SEG_RANGE = (0, 99)
POS_RANGE = (0, 527999)

# Names of the three report outputs of the whole job.
REPORT_NAMES = ["speedfines", "avgspeedfines", "accidents"]
