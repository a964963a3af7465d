"""A tiny hand-made set of sources covering the edge cases of the load.

All rows are made up for the tests.  NOTE says what each flight row tests.
"""

from __future__ import annotations

import os

AIRLINES_CSV = """IATA_CODE,AIRLINE
ZB,Zephyr Air
AB,Aurora Lines
MB,Meridian
ZC,Zephyr Air
"""

AIRPORTS_CSV = '''IATA_CODE,AIRPORT,CITY,STATE,COUNTRY,LATITUDE,LONGITUDE
PXA,"Port Alpha, Intl",Alpha,AA,USA,40.5,-75.25
BXB,Bravo Field,Bravo,BB,USA,,
CXC,"Charlie ""North"" Strip",Charlie,CC,USA,61.123456789,-149.9
'''

FLIGHTS_CSV = """YEAR,MONTH,DAY,NOTE,AIRLINE,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,ARRIVAL_DELAY,AIR_TIME,DISTANCE,CANCELLED,DIVERTED
2015,1,3,plain saturday,ZB,PXA,BXB,10,20,100,700,0,0
2015,1,2,lower histogram edge,ZB,PXA,CXC,-5,-60,200,1500,0,0
2015,1,4,upper edge and shared name,ZC,PXA,BXB,170,180,95,700,0,0
2015,1,5,truncation,AB,BXB,PXA,-2.7,-1.9,90.5,700,0,0
2015,1,5,beyond histogram,AB,BXB,PXA,175,181,91,700,0,0
2015,1,9,cancelled and alone on its date,MB,CXC,PXA,,,,1500,1,0
2015,1,2,diverted with NA token,ZB,CXC,PXA,4,NA,,1500,0,1
2015,1,2,both airports unknown,ZB,10001,10002,1,2,50,300,0,0
2015,1,3,lower-case code,AB,PXA,bxb,1,3,50,300,0,0
2015,1,3,unknown airline,QQ,PXA,BXB,0,0,99,700,0,0
2015,1,4,missing distance,ZB,PXA,BXB,7,8,98,,0,0
2015,1,4,cancelled orphan without airline,,10001,BXB,,,,700,1,0
2015,1,3,duplicate of first row,ZB,PXA,BXB,10,20,100,700,0,0
"""


def write_fixture(folder: str, flights: str = FLIGHTS_CSV) -> dict[str, str]:
    paths = {}
    for name, text in (("flights", flights), ("airlines", AIRLINES_CSV), ("airports", AIRPORTS_CSV)):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        paths[name] = path
    return paths
