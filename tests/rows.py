"""Helpers to build small landed trip tables inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclometrics.schemas import RAW_FIELDS

RAW_LINE_DDL = "source_file string, line_no long, " + ", ".join(f"{f} string" for f in RAW_FIELDS)

# A made-up, complete, valid trip line; tests override single fields.
BASE_TRIP = {
    "tripduration": "600",
    "starttime": "2016-01-04 08:00:00",
    "stoptime": "2016-01-04 08:10:00",
    "start_station_id": "1",
    "start_station_name": "Alder",
    "start_station_latitude": "42.0",
    "start_station_longitude": "-71.0",
    "end_station_id": "2",
    "end_station_name": "Birch",
    "end_station_latitude": "42.01",
    "end_station_longitude": "-71.0",
    "bikeid": "7",
    "usertype": "Subscriber",
    "birth_year": "1985",
    "gender": "1",
}


def trip_lines(spark: SparkSession, rows: list[dict], source_file: str = "201601-trips.csv") -> DataFrame:
    """Landed lines from partial dicts (missing fields take BASE_TRIP values).

    A dict may carry its own ``source_file``; ``line_no`` counts from 2 per file.
    """
    out = []
    counters: dict[str, int] = {}
    for r in rows:
        f = r.get("source_file", source_file)
        counters[f] = counters.get(f, 1) + 1
        full = {**BASE_TRIP, **{k: v for k, v in r.items() if k not in ("source_file", "line_no")}}
        out.append((f, r.get("line_no", counters[f]), *[full[k] for k in RAW_FIELDS]))
    return spark.createDataFrame(out, RAW_LINE_DDL)


# The golden month: eight landed lines of file 201601-trips.csv, in file order.
# Invented rows; rows 5-6 fail the duration filter, rows 7-8 hold a null.
GOLDEN_CSV = """tripduration,starttime,stoptime,start station id,start station name,start station latitude,start station longitude,end station id,end station name,end station latitude,end station longitude,bikeid,usertype,birth year,gender
600,2016-01-04 08:00:00,2016-01-04 08:10:00,1,Alder,42.0,-71.0,2,Birch,42.01,-71.0,7,Subscriber,1985,1
1200,2016-01-04 11:50:00,2016-01-04 12:10:00,1,Alder,42.0,-71.0,3,"Cedar, North",42.02,-71.0,7,Subscriber,1964,2
1200,2016-01-31 23:50:00,2016-02-01 00:10:00,2,Birch,42.01,-71.0,2,Birch,42.01,-71.0,8,Customer,\\N,0
1800,2016-02-01 13:00:00,2016-02-01 13:30:00,1,Alder,42.0,-71.0,2,Birch,42.01,-71.0,10,Subscriber,1944,9
0,2016-01-05 09:00:00,2016-01-05 09:00:00,1,Alder,42.0,-71.0,2,Birch,42.01,-71.0,7,Subscriber,1985,1
86400,2016-01-05 09:00:00,2016-01-06 09:00:00,1,Alder,42.0,-71.0,2,Birch,42.01,-71.0,7,Subscriber,1985,1
300,2016-01-07 09:00:00,2016-01-07 09:05:00,1,Alder,42.0,-71.0,2,Birch,42.01,-71.0,7,null,1985,1
300,2016-01-08 09:00:00,2016-01-08 09:05:00,1,Alder,42.0,-71.0,2,Birch,42.01,-71.0,7,Subscriber,,1
"""


def write_golden(folder: str, name: str = "201601-trips.csv", text: str = GOLDEN_CSV) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path
