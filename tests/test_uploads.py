"""Validated driver upload on a hand-made file covering every rule.

The people, refs and dates below are made up for the test.
"""

from __future__ import annotations

import pytest

from pitwall.plans.accounts import derive_accounts
from pitwall.plans.model import Model
from pitwall.sources.tables import FrameSource

LONG = "x" * 300


def rows():
    r = [
        ("ana_s", "Ana", "Silva", "1990-05-01", "2", "inserted", None),
        ("joao", "João", "Ávila", "1985-12-31", "2", "inserted", None),
        ("mary_jane", "Mary-Jane", "Doe", "1991-01-01", "1", "inserted", None),
        ("ok_comma", "Pat", "Lee, Jr", "1992-02-02", "3", "inserted", None),
        ("lewis2", "Lewis", "Hamilton", "1985-01-07", "1", "rejected", "duplicate_name"),
        ("hamilton", "Other", "Person", "1980-01-01", "1", "rejected", "duplicate_ref"),
        ("twin_a", "Sam", "Twin", "1980-01-01", "1", "inserted", None),
        ("twin_b", "sam", "TWIN", "1980-01-01", "1", "rejected", "duplicate_name"),
        ("dup_ref", "Ref", "One", "1980-01-01", "1", "inserted", None),
        ("DUP_REF ", "Ref", "Two", "1980-01-01", "1", "rejected", "duplicate_ref"),
        ("lh_pad", "  lewis  ", "  HAMILTON  ", "1980-01-01", "1", "rejected", "duplicate_name"),
        ("fmt", "F", "Mt", "31/12/2000", "1", "rejected", "date_format"),
        ("inv", "I", "Nv", "2001-02-30", "1", "rejected", "date_invalid"),
        ("fut", "F", "Ut", "2030-01-01", "1", "rejected", "date_future"),
        ("nodate", "N", "Od", "", "1", "rejected", "date_required"),
        ("bigc", "B", "Ig", "1980-01-01", "999999999", "rejected", "unknown_country"),
        ("zero", "Z", "Ero", "1980-01-01", "0", "rejected", "country_invalid"),
        ("neg", "N", "Eg", "1980-01-01", "-1", "rejected", "country_invalid"),
        ("letters", "L", "Et", "1980-01-01", "BR", "rejected", "country_invalid"),
        ("noc", "N", "Oc", "1980-01-01", "", "rejected", "country_invalid"),
        ("", "E", "Mpty", "1980-01-01", "1", "rejected", "ref_required"),
        ("nogiven", "", "G", "1980-01-01", "1", "rejected", "given_required"),
        ("nofamily", "F", "", "1980-01-01", "1", "rejected", "family_required"),
        ("  padded_ref  ", " Pad ", " Ded ", "1980-01-01", "1", "inserted", None),
        ("r" * 114, "Long", "Ref", "1980-01-01", "1", "inserted", None),
        ("gl", "g" * 101, "Long", "1980-01-01", "1", "inserted", None),
        ("dec", "De", "Cimal", "1980-01-01", "3.0", "inserted", None),
        ("expo", "Ex", "Po", "1980-01-01", "1e1", "rejected", "unknown_country"),
        (LONG, "Too", "Long", "1980-01-01", "1", "rejected", "ref_too_long"),
        ("l" * 149, "Log", "In", "1980-01-01", "1", "rejected", "login_too_long"),
        ("dupname_len", "Ana", "Silva", "1980-01-01", "999", "rejected", "duplicate_name"),
    ]
    return r


SECOND_FILE = [
    ("ref1", "Name", "One", "1980-01-01", "1", "inserted", None),
    ("ref1", "Name", "Two", "1980-01-01", "1", "rejected", "duplicate_ref"),
    ("ref2", "Name", "Two", "1980-01-01", "1", "inserted", None),
    ("again", "Ana", "Silva", "1980-01-01", "1", "rejected", "duplicate_name"),
]


@pytest.fixture(scope="module")
def model(spark):
    countries = spark.createDataFrame(
        [(1, "AA", "Aland", "EU", "w", None), (2, "BR", "Brasil", "SA", "w", None), (3, "ZZ", "Zed", "AF", "w", None)],
        "source_id long, code string, name string, continent string, wikipedia_link string, keywords string")
    nat = spark.createDataFrame([("Alandish", "AA"), ("Brazilian", "BR"), ("Zeddish", "ZZ")],
                                "nationality string, country_code string")
    drivers = spark.createDataFrame([("hamilton", "Lewis", "Hamilton", "Alandish", "1985-01-07")],
                                    "driver_id string, given_name string, family_name string, nationality string, "
                                    "date_of_birth string")
    uploads = []
    for batch, file_rows in ((1, rows()), (2, SECOND_FILE)):
        for i, (ref, g, f, dob, c, _, _) in enumerate(file_rows, start=1):
            uploads.append((batch, i, "c1", ref, g, f, dob, c))
    up = spark.createDataFrame(uploads, "batch_id long, row_no int, constructor_ref string, driver_ref string, "
                                        "given_name string, family_name string, date_of_birth string, country_id string")
    constructors = spark.createDataFrame([("c1", "Team One", "Alandish", "w")],
                                         "constructor_id string, name string, nationality string, wikipedia_url string")
    return Model(spark, FrameSource({"countries": countries, "nationality_map": nat, "drivers": drivers,
                                     "driver_uploads": up, "constructors": constructors}))


def test_account_table_upsert_is_idempotent(model, spark):
    import tempfile

    from pitwall.plans.accounts import upsert_account_table

    path = tempfile.mkdtemp(prefix="pitwall-accounts-") + "/accounts"
    accounts = derive_accounts(spark, model.constructors, model.drivers)
    first = sorted(map(tuple, upsert_account_table(spark, accounts, path).collect()), key=repr)
    again = sorted(map(tuple, upsert_account_table(spark, accounts, path).collect()), key=repr)
    assert first == again == sorted(map(tuple, accounts.collect()), key=repr)
    changed = spark.createDataFrame([("hamilton_d", "Piloto", "hamilton"), ("new_d", "Piloto", "new")],
                                    "login string, account_type string, owner_ref string")
    after = {r.login for r in upsert_account_table(spark, changed, path).collect()}
    assert after == {r.login for r in accounts.collect()} | {"new_d"}
