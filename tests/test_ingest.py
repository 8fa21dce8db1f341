"""Delivered files -> raw tables -> jobs."""

from __future__ import annotations

import os
import tempfile

from roadwatch.plans import analyses, inputs, loads
from roadwatch.sources.files import ingest_raw_files

# Made-up delivered files: two count rows per shard, one authority and one
# region per shard, and a short weather log.
COUNTS = {
    "NorthEngland": (
        "count_point_id,local_authoirty_ons_code,count_date,hour,pedal_cycles,two_wheeled_motor_vehicles,"
        "cars_and_taxis,buses_and_coaches,lgvs,all_hgvs,all_motor_vehicles,road_name\n"
        "1,LA01,2006-03-17 00:00:00,7,1,2,30,4,5,6,47,A1\n"
        "2,LA01,2006-03-17 00:00:00,8,0,1,20,2,3,4,30,A1\n"
    ),
    "Scotland": (
        "road_name,all_motor_vehicles,all_hgvs,lgvs,buses_and_coaches,cars_and_taxis,two_wheeled_motor_vehicles,"
        "pedal_cycles,hour,count_date,local_authority_ons_code,count_point_id\n"
        "M8,10,1,1,1,6,1,3,9,2006-03-18,SC01,3\n"
    ),
    "SouthEngland": (
        "count_point_id,local_authoirty_ons_code,count_date,hour,pedal_cycles,two_wheeled_motor_vehicles,"
        "cars_and_taxis,buses_and_coaches,lgvs,all_hgvs,all_motor_vehicles\n"
        "4,LA09,31/03/2006,7,1,1,1,1,1,1,5\n"
    ),
}
AUTHORITIES = {
    "NorthEngland": "local_authority_ons_code,local_authority_name,region_ons_code\nLA01,One,R1\n",
    "Scotland": "local_authority_ons_code,local_authority_name,region_ons_code\nSC01,Scot,R2\n",
    "SouthEngland": "local_authority_ons_code,local_authority_name,region_ons_code\nLA09,Nine,R3\n",
}
REGIONS = {
    "NorthEngland": "region_ons_code,region_name\nR1,North\n",
    "Scotland": "region_ons_code,region_name\nR2,Scotland\n",
    "SouthEngland": "region_ons_code,region_name\nR3,South\n",
}
LOG = [
    "Report 1 filed for LA01 on 17/3/2006 at 06:30 ; station observer noted conditions as: Fine without high winds",
    "Report 2 filed for LA01 on 17/3/2006 at 09:00 ; station observer noted conditions as: Fog or mist",
    "Report 3 filed for SC01 on 18/3/2006 at NA ; station observer noted conditions as: Raining",
    "",
]


def test_ingest_then_load(spark):
    folder = tempfile.mkdtemp(prefix="delivered-")
    for shard in COUNTS:
        for prefix, content in (("mainData", COUNTS), ("authorities", AUTHORITIES), ("regions", REGIONS)):
            with open(os.path.join(folder, f"{prefix}{shard}.csv"), "w") as f:
                f.write(content[shard])
    with open(os.path.join(folder, "weather.txt"), "w") as f:
        f.write("\n".join(LOG) + "\n")
    data_dir = tempfile.mkdtemp(prefix="tables-")
    ingest_raw_files(spark, folder, data_dir)

    rows = {r.count_point_id: (r.authority, r.valid) for r in inputs.read_count_shards(spark, data_dir).collect()}
    assert rows == {1: ("LA01", True), 2: ("LA01", True), 3: ("SC01", True), 4: ("LA09", False)}
    reports = {r.line_no: r.weather for r in inputs.parse_weather_reports(spark, data_dir).collect()}
    assert reports == {1: "Fine without high winds", 2: "Fog or mist", 3: "Raining"}
    facts = loads.load_facts(spark, data_dir).collect()
    # 07:00 is nearer 06:30, 08:00 is nearer 09:00, the Scottish count takes
    # the midnight report 9 hours earlier.
    by_slot = {(r.local_authority_ons_code, r.hour) for r in facts}
    assert by_slot == {("LA01", 7), ("LA01", 8), ("SC01", 9)}
    total = sum(r.total_count for r in analyses.traffic_by_decade_hour(spark, data_dir).collect())
    assert total == (1 + 2 + 30 + 4 + 5 + 6 + 47) + (0 + 1 + 20 + 2 + 3 + 4 + 30) + (3 + 1 + 6 + 1 + 1 + 1 + 10)
