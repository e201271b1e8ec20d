"""Landing, CSV conversion, the ledger and archives, on files the tests write.

All file contents below are made up for the tests.
"""

import csv
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from clinarc.functions.columns import stamp_text
from clinarc.plans import conversion
from clinarc.sources import archives, landing
from clinarc.sources.csv_records import read_records
from clinarc.sources.ledger import Ledger, read_ledger
from clinarc.sources.raw import read_raw
from clinarc.sources.store import TableStore


def paths_df(spark, paths):
    return spark.createDataFrame([(p,) for p in paths], "path string")


def write(root, rel, text):
    target = os.path.join(root, rel)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_route_entities(spark):
    df = paths_df(spark, ["drop/a/Providers.csv", "CONDITIONS.Csv", "drop/claims.csv", "drop/patients", "drop/b/notes.md"])
    got = {r["path"]: (r["entity"], r["accepted"]) for r in landing.route_entities(df, " providers,Conditions , patients").collect()}
    assert got == {"drop/a/Providers.csv": ("providers", True), "CONDITIONS.Csv": ("conditions", True), "drop/claims.csv": ("claims", False),
                   "drop/patients": ("patients", False), "drop/b/notes.md": ("notes", False)}
    with pytest.raises(ValueError):
        landing.route_entities(df, ",, ")


def test_discover_and_pending(spark):
    early, middle, late = "2026-04-07T05:30:00Z", "2026-04-08T05:30:00Z", "2026-04-10T05:30:00Z"
    files = paths_df(spark, [
        f"in/{late}/providers.csv", f"in/{late}/conditions.csv", f"in/{late}/read.me", f"in/{early}/providers.CSV",
        f"in/{middle}/conditions.csv", "in/2026-04-31T05:30:00Z/providers.csv", "in/today/providers.csv",
    ])
    found = landing.discover_batches(files)
    counts = {stamp: n for stamp, n in landing.pending_batches(found, None)
              .select(stamp_text("ingested_at"), "files").collect()}
    assert counts == {early: 1, middle: 1, late: 2}
    # made up for the test: two sound entries, one without a conversion time, one that is no stamp
    ledger = read_ledger(spark.createDataFrame(
        [(middle, "2026-04-08T06:00:00Z"), (early, "2026-04-07T06:00:00Z"), (late, ""), ("soon", "2026-04-11T06:00:00Z")],
        "ingested_at string, transformed_at string"))
    assert ledger.count() == 2
    pending = [r[0] for r in landing.pending_batches(found, ledger).select(stamp_text("ingested_at")).collect()]
    assert pending == [late]


def test_batch_completeness(spark):
    files = landing.discover_batches(paths_df(spark, [
        "r/2023-01-01T00:00:00Z/patients.csv", "r/2023-01-01T00:00:00Z/Patients.CSV",
        "r/2023-01-01T00:00:00Z/observations.csv"]))
    got = {(r["entity"], r["status"]) for r in landing.batch_completeness(files, ["patients", "encounters"]).collect()}
    assert got == {("patients", "present"), ("encounters", "missing"), ("observations", "unexpected")}


def test_ledger_record_keeps_old_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="ledger-", dir=os.environ.get("TMPDIR", "/tmp")))
    seed = spark.createDataFrame([("2023-01-01T00:00:00Z", "2023-01-01T01:00:00Z")],
                                 "ingested_at string, transformed_at string")
    ledger = Ledger(store, seed)
    done = ledger.read().limit(0).select("ingested_at").unionByName(
        spark.createDataFrame([("2023-01-02T00:00:00Z",)], "s string").select(
            landing.stamp_instant(F.col("s")).alias("ingested_at")))
    out = {a: b for a, b in ledger.record(done, "2023-01-03T00:00:00Z")
           .select(stamp_text("ingested_at"), stamp_text("transformed_at")).collect()}
    assert out == {"2023-01-01T00:00:00Z": "2023-01-01T01:00:00Z", "2023-01-02T00:00:00Z": "2023-01-03T00:00:00Z"}


CSV_A = 'Id,NAME,NOTE\n1,Ann,"said ""hi"""\n2,,NA\n3,Bo,"two\nlines"\n'
CSV_B = 'NOTE,Id,NAME\nx,4,Cy\n'


def test_conversion_binds_by_name_and_records_batches(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    write(root, "2023-01-01T00:00:00Z/patients.csv", CSV_A)
    write(root, "2023-01-02T00:00:00Z/Patients.CSV", CSV_B)
    write(root, "2023-01-02T00:00:00Z/observations.csv", CSV_B)
    write(root, "not-a-stamp/patients.csv", CSV_B)
    dest = tempfile.mkdtemp(prefix="raw-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    ledger = Ledger(store)
    report = conversion.convert_batches(spark, root, dest, ledger, allow=["patients"])
    assert sorted(report.converted) == [("patients", "2023-01-01T00:00:00Z"), ("patients", "2023-01-02T00:00:00Z")]
    assert len(report.skipped_files) == 1
    raw = spark.read.parquet(f"{dest}/patients").select("id", "name", "note").collect()
    assert sorted((r["id"], r["name"], r["note"]) for r in raw) == [
        ("1", "Ann", 'said "hi"'), ("2", "", "NA"), ("3", "Bo", "two\nlines"), ("4", "Cy", "x")]
    assert ledger.read().count() == 2
    # A rerun finds nothing pending and changes nothing.
    again = conversion.convert_batches(spark, root, dest, ledger, allow=["patients"])
    assert again.converted == [] and read_raw(spark, dest, "patients").count() == 4
    stamps = sorted(r[0] for r in read_raw(spark, dest, "patients").select(stamp_text("ingested_at")).distinct().collect())
    assert stamps == ["2023-01-01T00:00:00Z", "2023-01-02T00:00:00Z"]


def test_rerun_overwrites_partitions(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    write(root, "2023-01-01T00:00:00Z/patients.csv", CSV_A)
    dest = tempfile.mkdtemp(prefix="raw-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="tables-"))
    todo, _ = conversion.plan_files(spark, root, Ledger(store))
    conversion.convert_files(spark, todo, dest)
    conversion.convert_files(spark, todo, dest)
    assert read_raw(spark, dest, "patients").count() == 3


def test_failed_batch_stops_the_mark(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    write(root, "2023-01-01T00:00:00Z/patients.csv", CSV_A)
    # A made-up broken file: its second record has more fields than the header.
    write(root, "2023-01-02T00:00:00Z/patients.csv", 'Id,NAME\n5,Di\n6,Ed,extra,more\n')
    write(root, "2023-01-03T00:00:00Z/patients.csv", CSV_B)
    dest = tempfile.mkdtemp(prefix="raw-")
    ledger = Ledger(TableStore(spark, tempfile.mkdtemp(prefix="tables-")))
    report = conversion.convert_batches(spark, root, dest, ledger)
    assert [f[1] for f in report.failed_files] == ["2023-01-02T00:00:00Z"]
    assert report.recorded == ["2023-01-01T00:00:00Z"]
    recorded = [r[0] for r in ledger.read().select(stamp_text("ingested_at")).collect()]
    assert recorded == ["2023-01-01T00:00:00Z"]


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("export/", "")
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tables-"))


def archive_table(spark, archives_by_name):
    return spark.createDataFrame([(n, bytearray(c)) for n, c in archives_by_name.items()], "archive_name string, content binary")


STAMP = "2023-01-05T00:00:00Z"


def test_archives_land_and_convert(spark):
    content = make_zip({"patients.csv": "id,name\n1,a\n", "encounters.csv": "id,patient_id\n9,1\n",
                        "nested/patients.csv": "name,id\nb,2\n", "observations.csv": "id\n1\n"})
    arch = archive_table(spark, {"a.zip": content})
    members = archives.expand_archives(arch).collect()
    assert sorted(m["member_path"] for m in members) == [
        "encounters.csv", "nested/patients.csv", "observations.csv", "patients.csv"]
    root = tempfile.mkdtemp(prefix="landing-")
    report = {r["member_path"]: r for r in archives.land_archives(arch, root, STAMP, new_store(spark)).collect()}
    assert report["observations.csv"]["landed_path"] is None and not report["observations.csv"]["accepted"]
    for m in ("patients.csv", "nested/patients.csv", "encounters.csv"):
        assert report[m]["landed_path"].endswith(f"/{STAMP}/{report[m]['file_name']}")
        with open(os.path.join(root, report[m]["landed_path"]), "rb") as fh:
            assert fh.read() == zipfile.ZipFile(io.BytesIO(content)).read(m)
    dest = tempfile.mkdtemp(prefix="raw-")
    counts = {r["entity"]: r["rows"] for r in archives.convert_archives(spark, arch, dest, STAMP).collect()}
    assert counts == {"patients": 2, "encounters": 1}
    names = sorted((r["id"], r["name"]) for r in spark.read.parquet(f"{dest}/patients").collect())
    assert names == [("1", "a"), ("2", "b")]
    with pytest.raises(ValueError):
        archives.land_archives(arch, root, STAMP, new_store(spark), allow=[])


def test_thousands_of_archives_share_file_name_and_stamp(spark):
    # Made-up deliveries: every archive holds a patients.csv of its own.
    many = archive_table(spark, {f"d{i}.zip": make_zip({"patients.csv": f"id,first\n{i},x\n"}) for i in range(3000)})
    root, store, dest = tempfile.mkdtemp(prefix="landing-"), new_store(spark), tempfile.mkdtemp(prefix="raw-")
    first = archives.land_archives(many.repartition(8), root, STAMP, store)
    assert first.select(F.lower("landed_path")).distinct().count() == 3000
    # the same archive name again, with other content, later under the same stamp
    again = archives.land_archives(archive_table(spark, {"d7.zip": make_zip({"patients.csv": "id,first\n5000,y\n"})}), root, STAMP, store)
    assert again.join(first, "landed_path", "left_semi").count() == 0
    report = conversion.convert_batches(spark, root, dest, Ledger(store))
    assert report.converted == [("patients", STAMP)] and not report.failed_files
    ids = {int(r["id"]) for r in read_raw(spark, dest, "patients").select("id").collect()}
    assert ids == {*range(3000), 5000}


def test_archive_members_follow_the_rules_of_landed_files(spark):
    # Made-up members: only a header, a repeated column name, no extension, records that do not fit, nothing at all.
    arch = archive_table(spark, {"a.zip": make_zip({
        "providers.csv": "id,name\n", "patients.csv": "id,first,first\n1,a,b\n", "conditions": 'code,description\n7,"two\nlines"\n',
        "x/patients.csv": "id,first\n2,c\n3\n4,d,e\n", "encounters.csv": "",
        "y/patients.csv": "id,first\n5\n", "z/patients.csv": 'id,first\n6,"cut off\n'})})
    dest = tempfile.mkdtemp(prefix="raw-")
    counts = {r["entity"]: r["rows"] for r in archives.convert_archives(spark, arch, dest, STAMP).collect()}
    assert counts == {"providers": 0, "patients": 2, "conditions": 1, "encounters": 0}
    failed = {r["member_path"]: r["error"] for r in TableStore(spark, f"{dest}/_reports").read("failed_members").collect()}
    assert failed == {"x/patients.csv": "1 records do not fit the header", "encounters.csv": "no header record",
                      "z/patients.csv": "the file ends inside a quoted field"}


def test_bad_files_are_set_aside_and_the_others_converted(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    early, late = "2023-01-01T00:00:00Z", "2023-01-02T00:00:00Z"
    write(root, f"{early}/patients.csv", CSV_A)
    # Made-up broken deliveries: records that do not fit, blank lines without a header, and no bytes at all.
    write(root, f"more/{late}/patients.csv", "Id,NAME\n5,Di\n6,Ed,extra,more\n")
    write(root, f"{late}/encounters.csv", "\n\n")
    write(root, f"{late}/providers.csv", "")
    write(root, f"{late}/patients.csv", CSV_B)
    dest = tempfile.mkdtemp(prefix="raw-")
    ledger = Ledger(new_store(spark))
    report = conversion.convert_batches(spark, root, dest, ledger)
    assert {(f[0].split(root)[1], f[1], f[2]) for f in report.failed_files} == {
        (f"/more/{late}/patients.csv", late, "1 records do not fit the header"),
        (f"/{late}/encounters.csv", late, "no header record"), (f"/{late}/providers.csv", late, "no header record")}
    assert sorted(report.converted) == [("patients", early), ("patients", late)]
    assert sorted(r["id"] for r in read_raw(spark, dest, "patients").collect()) == ["1", "2", "3", "4"]
    assert report.recorded == [early] and ledger.read().count() == 1


def test_damaged_files_fail_alone(spark):
    root, dest = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="raw-")
    # Made-up damage: bytes of another encoding, a cut inside quotes, a record too long; and sound files with short records and stray quotes.
    files = {"a/patients.csv": b"id,first\n1,Zo\xeb\n", "b/patients.csv": b'id,first\n2,"never\nclosed\n3,x\n', "c/patients.csv": b"id,first\n4,x,y\n",
             "d/patients.csv": b"\r\n\r\n", "e/patients.csv": b'\xef\xbb\xbfid,first\r\n5\r\n\r\n6,5" tape\r\n7,"two\r\nlines"\r\n', "f/patients.csv": b"id,first"}
    for name, content in files.items():
        folder = os.path.join(root, name.split("/")[0], STAMP)
        os.makedirs(folder)
        with open(os.path.join(folder, "patients.csv"), "wb") as fh:
            fh.write(content)
    report = conversion.convert_batches(spark, root, dest, Ledger(new_store(spark)))
    assert {p.split("/")[-3]: e for p, _, e in report.failed_files} == {
        "a": "not valid UTF-8", "b": "the file ends inside a quoted field", "c": "1 records do not fit the header", "d": "no header record"}
    assert {r["path"].split("/")[-3]: r["rows"] for r in report.files.where("error is null").collect()} == {"e": 3, "f": 0}
    assert sorted((r["id"], r["first"]) for r in read_raw(spark, dest, "patients").collect()) == [("5", ""), ("6", '5" tape'), ("7", "two\r\nlines")]
    assert report.recorded == []


@pytest.mark.parametrize("block", [100, 700])
def test_one_large_file_is_read_by_many_tasks(spark, block):
    root = tempfile.mkdtemp(prefix="landing-")
    # Made-up values: quoted line breaks, doubled quotes and commas, some longer than a block.
    values = ["plain", 'a "quoted" word', "one\ntwo\n\nthree", ",\n,", '"', "\n".join(f'line {i} "x"' for i in range(20)), ""]
    rows = [[str(i), values[i * 5 % 7], values[i % 7]] for i in range(60)]
    os.makedirs(os.path.join(root, STAMP))
    with open(os.path.join(root, STAMP, "patients.csv"), "w", newline="") as fh:
        csv.writer(fh, lineterminator="\n").writerows([["id", "first", "last"], *rows])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        records, faults = read_records(spark, landing.list_files(spark, root).toPandas()["path"], tempfile.mkdtemp(prefix="records-"))
        found = records.orderBy("block", "place").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert not faults and [r["record"] for r in found] == [["id", "first", "last"], *rows]
    assert len({r["block"] for r in found}) > 3
