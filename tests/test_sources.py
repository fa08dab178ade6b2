"""Staged delimited files and uploaded driver files, written by the test.

All names, refs and codes in these files are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pitwall.plans import reports
from pitwall.plans.model import Model
from pitwall.sources.staged import StagedFiles, read_upload

FILES = {
    "countries.csv": '"source_id","code","name","continent","Wikipedia_url ","keywords"\n'
                     '"1","AA","Aland","EU","w",""\n"2","NA","Namibia","AF","w","x, y"\n',
    "constructors.csv": 'constructorRef,name,nationality,url\nteam_a,"Team A, Ltd",Alandish,w\n',
    "drivers.csv": 'driverRef,givenName,familyName,nationality,dob\nd1,Ana,Silva,alandish ,1990-01-02\n'
                   'd2,Bo,"Quote ""Q"" Lee",Namibian,\n',
    "circuits.csv": 'circuitRef,name,lat,lng,location,country,url\nc1,Ring One,1.5,2.5,Town,Aland,w\n',
    "races.csv": 'raceId,year,round,name,date,time,circuitRef\n1,2020,1,"GP\nOne",2020-05-01,14:00:00Z,C1\n'
                 '2,2020,2,GP Two,2020-06-01,,nowhere\n',
    "results.csv": 'raceId,driverRef,constructorRef,grid,position,positionOrder,points,laps,status\n'
                   '1,d1,team_a,1,1,1,"25,0",50,Finished\n1,d1,team_a,1,1,1,"25,0",50,Finished\n'
                   '1,D2 ,team_a,2,R,2,0,10,Engine\n',
    "driver_standings.csv": 'season,round,driverRef,position,points,wins\n2020,1,d1,1.0,25,1\n',
    "constructor_standings.csv": 'season,round,constructorRef,position,points,wins\n2020,1,ghost,,0,0\n',
}
NATIONALITY = [("Alandish", "AA"), ("Namibian", "NA")]


@pytest.fixture(scope="module")
def staged(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-staged-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    nat = spark.createDataFrame(NATIONALITY, "nationality string, country_code string")
    return Model(spark, StagedFiles(spark, folder, nationalities=nat))


def test_staged_files_conform(staged):
    c = {r.code: r for r in staged.countries.collect()}
    assert c["NA"].name == "Namibia" and c["NA"].continent_name == "Africa"
    d = {r.driver_ref: r for r in staged.drivers.collect()}
    assert d["d1"].country_code == "AA" and d["d2"].family_name == 'Quote "Q" Lee'
    races = {r.race_id: r for r in staged.races.collect()}
    assert set(races) == {1} and races[1].race_name == "GP\nOne" and races[1].race_time == "14:00:00"
    res = staged.results.collect()
    assert len(res) == 2 and {r.points for r in res} == {25, 0}
    st = {r.kind: r.linked for r in staged.standings.collect()}
    assert st == {"driver": True, "constructor": False}
    board = reports.latest_constructor_points.build(staged).collect()
    assert [(r.constructor_ref, float(r.total_points)) for r in board] == [("team_a", 25.0)]


def test_tab_separated_files_and_built_in_nationalities(spark, tmp_path):
    (tmp_path / "timeZones.tsv").write_text('CountryCode\tTimeZoneId\tGMT\tDST\tRaw\nNA\tAfrica/Windhoek\t2.0\t2,5\t\n', encoding="utf-8")
    (tmp_path / "featureCodes_en.tsv").write_text('P.PPL\tpopulated, place\t"a ""town"" or\nvillage"\nnull\tnot available\t\n', encoding="utf-8")
    source = StagedFiles(spark, str(tmp_path))
    assert tuple(source.table("time_zones").first()) == ("NA", "Africa/Windhoek", "2.0", "2,5", None)
    assert [tuple(r) for r in source.table("feature_codes").collect()] == [
        ("P.PPL", "populated, place", 'a "town" or\nvillage'), ("null", "not available", None)]
    assert source.table("nationality_map").filter("nationality = 'brazilian'").first().country_code == "BR"


@pytest.mark.parametrize("row", ["1,d1,team_a", "1,d1,team_a,1,1,1,25,50,Finished,more"])
def test_rows_that_do_not_fit_fail(spark, tmp_path, row):
    (tmp_path / "results.csv").write_text(FILES["results.csv"] + row + "\n", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        StagedFiles(spark, str(tmp_path)).table("results").select("race_id").collect()
    upload = tmp_path / "up.csv"
    upload.write_text("driver_ref,given_name,family_name,date_of_birth,country_id\nx1,Ana,Lee,1990-01-01,1\n"
                      + ",".join(["x"] * (3 if row.endswith("a") else 6)) + "\n", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_upload(spark, str(upload), batch_id=1, constructor_ref="team_a").select("driver_ref").collect()


def test_upload_file_header_and_rows(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-upload-")
    path = os.path.join(folder, "up.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿Driver Ref, Given-Name ,family_name,date_of_birth,country_id\n"
                'x1,Ana,"Lee, Jr",1990-01-01,1\n\n  x2 , Bo ,Oz,1991-02-02,2\n')
    rows = read_upload(spark, path, batch_id=7, constructor_ref="team_a").orderBy("row_no").collect()
    assert [(r.row_no, r.driver_ref, r.family_name) for r in rows] == [(1, "x1", "Lee, Jr"), (2, "x2", "Oz")]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("driver_ref,given_name\nx,y\n")
    with pytest.raises(ValueError, match="family_name"):
        read_upload(spark, bad, batch_id=8, constructor_ref="team_a")
