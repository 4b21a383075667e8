import datetime as dt
import json
import os

from conftest import rows
from strata.sources import readers, schemas


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_keeps_text_exactly(spark, workdir):
    _write(f"{workdir}/d/races.csv",
           "raceId,year,round,circuitId,name,date,time,url\n"
           '1,2020,1,3,"A, B",2020-03-01,\\N,\n'
           '2,2020,2,3,x,2020-03-08,"",u\n'
           "3,2020,3,3, padded ,2020-03-15, 13:10:00,u\n"
           "4,\\N,4,3,y,,14:00,u\n")
    df = readers.read_feed(spark, workdir, "d", "races")
    got = rows(df, "raceId", "year", "name", "date", "time", "url")
    assert got[0][2:] == ("A, B", dt.date(2020, 3, 1), "\\N", None)
    assert got[1][4] == "" and got[2][2] == " padded " and got[2][4] == " 13:10:00"
    assert got[3][1] is None and got[3][3] is None  # '\N' in a number field is NULL


def test_headerless_csv_folder_binds_by_position(spark, workdir):
    _write(f"{workdir}/d/lap_times/a.csv", "10,1,3,7,1:30.1,90100\n")
    _write(f"{workdir}/d/lap_times/b.csv", "10,2,1,7,1:29.0,89000\n")
    df = readers.read_feed(spark, workdir, "d", "lap_times")
    assert rows(df, "driverId", "position", "lap") == [(1, 3, 7), (2, 1, 7)]


def test_multiline_json_documents_and_nested_names(spark, workdir):
    _write(f"{workdir}/d/qualifying/q1.json", json.dumps([{"qualifyId": 1, "raceId": 2, "q1": ""}], indent=2))
    _write(f"{workdir}/d/qualifying/q2.json", json.dumps([{"qualifyId": 3, "q2": "\\N"}], indent=2))
    q = readers.read_feed(spark, workdir, "d", "qualifying")
    assert rows(q, "qualifyId", "raceId", "q1", "q2") == [(1, 2, "", None), (3, None, None, "\\N")]
    _write(f"{workdir}/d/drivers.json",
           json.dumps({"driverId": 1, "name": {"forename": "Zoë", "surname": "Ng"}}) + "\n"
           + json.dumps({"driverId": 2}) + "\n")
    d = readers.read_feed(spark, workdir, "d", "drivers")
    assert rows(d, "driverId", "name.forename") == [(1, "Zoë"), (2, None)]
    assert d.schema["name"].dataType == schemas.DRIVER_NAME


def test_inferred_json_types(spark, workdir):
    _write(f"{workdir}/r.json",
           json.dumps({"resultId": 1, "points": 2.5, "time": "\\N"}) + "\n" + json.dumps({"resultId": 2, "points": 0}) + "\n")
    df = readers.read_json_inferred(spark, f"{workdir}/r.json")
    assert df.columns == ["points", "resultId", "time"]
    assert dict(df.dtypes) == {"points": "double", "resultId": "bigint", "time": "string"}
