"""Synthetic test feed small enough to compute expected results by hand."""

FILES = {
    "agency.txt": """agency_id,agency_name,agency_url,agency_timezone,agency_phone,agency_lang
AG,Demo Transit,https://example.org,Asia/Singapore,,en
""",
    "routes.txt": """route_id,agency_id,route_short_name,route_long_name,route_desc,route_type,route_color,\
route_text_color,category,status
RA,AG,A,Amber Line,,1,FFAA00,000000,LRT,valid
RB,AG,B,Blue Line,,1,0000FF,FFFFFF,MRT,valid
RC,AG,C,Coral Line,,1,FF7F50,000000,MRT,planned
""",
    "stops.txt": """stop_id,stop_name,stop_lat,stop_lon,category,route_id,geometry,isOKU,status,search
S1,Alder,3.10,101.60,LRT,RA,,true,valid,
S2,Birch,3.11,101.61,LRT,RA,,true,valid,
S2,Birch,3.11,101.61,LRT,RB,,true,valid,
S3,Cedar,3.12,101.62,MRT,RB,,false,valid,
""",
    "trips.txt": """route_id,service_id,trip_id,trip_headsign,direction_id,shape_id
RA,WK,T1,To Birch,0,H1
RB,WK,T2,To Cedar,0,H1
RA,WE,T3,To Alder,1,H1
RB,WK,T4,To Cedar,0,H1
RA,OLD,T5,To Alder,1,H1
""",
    "stop_times.txt": """route_id,direction_id,trip_id,arrival_time,departure_time,stop_id,stop_sequence
A,0,T1,6:00:00,6:00:20,S1,1
A,0,T1,06:02:30,06:03:00,S2,2
B,0,T2,06:00:00,06:00:20,S2,1
B,0,T2,06:04:00,06:04:20,S3,2
A,1,T3,06:00:00,06:00:20,S2,1
B,0,T4,08:01:00,08:01:20,S2,1
A,1,T5,06:00:00,06:00:20,S2,1
""",
    "calendar.txt": """service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date
WK,1,1,1,1,1,0,0,20240101,20241231
WE,0,0,0,0,0,1,1,20240101,20241231
OLD,1,1,1,1,1,1,1,20230101,20231231
""",
    "frequencies.txt": """trip_id,start_time,end_time,headway_secs
T1,08:00:00,08:10:00,600
T1,08:10:00,08:25:00,600
T2,23:50:00,24:10:00,1200
T3,08:00:00,08:00:00,600
T5,08:00:00,08:05:00,600
""",
    "shapes.txt": """shape_id,shape_pt_lon,shape_pt_lat,shape_pt_sequence
H1,101.60,3.10,1
H1,101.61,3.11,2
""",
}


def feed_with_replacement(filename: str, old: str, new: str) -> dict[str, str]:
    """Return a copy of the feed with `old` replaced by `new` in the given file."""
    assert old in FILES[filename]
    return {**FILES, filename: FILES[filename].replace(old, new)}


def feed_without_file(filename: str) -> dict[str, str]:
    return {name: text for name, text in FILES.items() if name != filename}
