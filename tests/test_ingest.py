"""Export parsing: records at any depth, rejected tags, DTDs, archives and the real files."""

from __future__ import annotations

import io
import os
import re
import xml.etree.ElementTree as ET
import zipfile

import pytest
from pyspark.sql import functions as F

from pulseframe.sources import exports
from pulseframe.sources.tables import read_table

# Made-up export text for the tests: a DTD that mentions Record, nested and commented-out
# records, both quote styles, entities, a child element with its own attributes, a tag that
# repeats an attribute and a final tag cut off by the end of the file.
DTD = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE HealthData [
<!ELEMENT HealthData (ExportDate,Me,(Record|Correlation|Workout)*)>
<!ATTLIST Record type CDATA #REQUIRED value CDATA #IMPLIED>
]>
"""
BODY = """<HealthData locale="en_US">
 <ExportDate value="2024-01-01 00:00:00 -0500"/>
 <Me HKCharacteristicTypeIdentifierBiologicalSex="HKBiologicalSexFemale"/>
 <Record type="A" sourceName='Ann &amp; Bo' value="1" startDate="2024-01-01 08:00:00 -0500">
  <MetadataEntry key="k" value="child"/>
 </Record>
 <!-- <Record type="Commented" value="0"/> -->
 <Correlation type="C" value="corr">
  <Record type="B" value="&lt;2&gt;" unit="count"/>
 </Correlation>
 <Record type="Dup" value="1" value="2"/>
 <Record type="A" sourceName='Ann &amp; Bo' value="1" startDate="2024-01-01 08:00:00 -0500"/>
 <Record type="Spaces" value="  padded  " note="a&#10;b"/>
"""
CLEAN = DTD + BODY + "</HealthData>\n"
CUT = DTD + BODY + '<Record type="Cut" value="'


def _zip(text: str, member: str = exports.EXPORT_MEMBER) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, text)
    return buf.getvalue()


def _files(spark, entries):
    return spark.createDataFrame(entries, "path string, content binary")


def _records_by_etree(text: str):
    """Record attributes as Python's XML parser reads them, with the inline DTD left out
    (a broken DTD would stop that parser; it carries no records)."""
    doctype = text.find("<!DOCTYPE")
    if doctype >= 0:
        root = re.search(r"<HealthData[\s/>]", text)
        text = text[:doctype] + text[root.start():]
    out = []
    for el in ET.fromstring(text.encode("utf-8")).iter("Record"):
        out.append(dict(el.attrib))
    return out


def test_clean_file_matches_an_xml_parser(spark):
    files = _files(spark, [("/in/subject=7/a/export.xml", CLEAN.encode()), ("/in/subject=8/b/export.zip", _zip(CLEAN))])
    parsed = exports.parse_exports(files)
    raw = exports.raw_records(parsed)
    got = sorted(
        (r["subject_id"], tuple(sorted((k, v) for k, v in r.asDict().items() if k not in ("subject_id", "path") and v is not None)))
        for r in raw.collect()
    )
    # The duplicated-attribute tag is not XML at all; the XML parser sees the file without it.
    reference = [rec for rec in _records_by_etree(CLEAN.replace('<Record type="Dup" value="1" value="2"/>', ""))]
    expected = sorted((s, tuple(sorted(rec.items()))) for s in (7, 8) for rec in reference)
    assert got == expected
    report = {r["path"]: (r["records"], r["corrupt"], r["truncated"]) for r in exports.corrupt_records(parsed).collect()}
    assert report == {"/in/subject=7/a/export.xml": (4, 1, False), "/in/subject=8/b/export.zip": (4, 1, False)}


def test_cut_off_file_counts_rejected_tags(spark):
    parsed = exports.parse_exports(_files(spark, [("/in/subject=9/c/export.xml", CUT.encode())]))
    report = exports.corrupt_records(parsed).collect()[0]
    assert (report["records"], report["corrupt"], report["truncated"]) == (4, 2, True)
    reasons = sorted(r["reason"] for r in exports.rejected_tags(parsed).collect())
    assert reasons == ["cut off by end of file", "repeated attribute"]
    attrs = {r["attribute"]: (r["records"], r["files"]) for r in exports.discover_attributes(parsed).collect()}
    assert attrs["type"] == (4, 1) and attrs["note"] == (1, 1) and "key" not in attrs


def test_dtd_changes_no_row(spark):
    broken_dtd = DTD.replace("]>", "<!ATTLIST broken")  # deliberately broken declaration
    entries = [
        ("/in/subject=1/x/export.xml", CLEAN.encode()),
        ("/in/subject=1/y/export.xml", (broken_dtd + BODY + "</HealthData>").encode()),
        ("/in/subject=1/z/export.xml", ('<?xml version="1.0"?>\n' + BODY + "</HealthData>").encode()),
    ]
    raw = exports.raw_records(exports.parse_exports(_files(spark, entries)))
    by_path = {}
    for r in raw.collect():
        by_path.setdefault(r["path"], []).append(
            tuple(sorted((k, v) for k, v in r.asDict().items() if k != "path" and v is not None))
        )
    rows = [sorted(v) for v in by_path.values()]
    assert len(rows) == 3 and rows[0] == rows[1] == rows[2]


def test_archive_without_export_member_fails_naming_it(spark):
    files = _files(spark, [("/in/subject=2/bad/export.zip", _zip(CLEAN, member="other.xml"))])
    with pytest.raises(Exception, match="subject=2/bad/export.zip"):
        exports.parse_exports(files).count()


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_real_files_match_an_xml_parser(spark, request, scale):
    d = request.getfixturevalue(scale)
    files = read_table(spark, d, "export_files")
    parsed = exports.parse_exports(files)
    raw = exports.raw_records(parsed).collect()
    rejected = {}
    for r in exports.rejected_tags(parsed).collect():
        rejected.setdefault(r["path"], []).append(r["tag"])
    truncated = {r["path"] for r in exports.corrupt_records(parsed).collect() if r["truncated"]}
    expected = []
    for r in files.select("path", "content").collect():
        if r["path"] in truncated:
            continue
        text = b"".join(exports.export_chunks(r["path"], bytes(r["content"]))).decode()
        # The XML parser refuses the whole file over one bad tag; it reads the rest of it.
        for tag in rejected.get(r["path"], []):
            text = text.replace(tag, "", 1)
        for rec in _records_by_etree(text):
            expected.append((r["path"], tuple(sorted(rec.items()))))
    got = [
        (r["path"], tuple(sorted((k, v) for k, v in r.asDict().items() if k not in ("subject_id", "path") and v is not None)))
        for r in raw
        if r["path"] not in truncated
    ]
    assert sorted(got) == sorted(expected)
    assert all(r["subject_id"] == int(os.path.normpath(r["path"]).split("subject=")[1].split("/")[0]) for r in raw)


# Made-up export with comments, sections and broken tags that slices may cut through.
TRICKY = """<?xml?><!DOCTYPE HealthData [ <!-- open <x> ]><HealthData locale="x">
<Record a="1>" b='2'/><!-- <Record/> --><![CDATA[<Record/> ]]><Record c="\u00e9" c="2"><M/></Record><Record x="1"
<Record y="2"/><Workout q="&lt;"/><!--><Record/>--></HealthData><Record z='""".encode()


def _tags(size: int, chunk: int) -> list[tuple]:
    found = []
    for start, last, text in exports.cut_text((TRICKY[i : i + chunk] for i in range(0, len(TRICKY), chunk)), size):
        for kind, *rest in exports.scan_tags(text.decode(), exports.PARSED_TAGS, last):
            if kind == "rejected":
                rest[2] = start + len(text.decode()[: rest[2]].encode())
            found += [(kind, *rest)] if kind != "end" or rest[0] else []
    return sorted(found, key=repr)


def test_slices_of_any_size_give_the_same_rows():
    whole = _tags(10**6, 10**6)
    assert [(kind, rest[0]) for kind, *rest in whole].count(("tag", "Record")) == 2
    assert sum(kind == "rejected" for kind, *_ in whole) == 3
    for size in range(1, 330, 7):
        for chunk in (1, 3, 10, 50, 1000):
            assert _tags(size, chunk) == whole, (size, chunk)


def test_long_exports_are_never_held_whole():
    tag = b'<Record type="A" value="1"/>' * 1000
    chunks = (b"<HealthData>" if i == 0 else tag for i in range(2000))
    slices = [len(text) for _, _, text in exports.cut_text(chunks, 1 << 20)]
    assert sum(slices) > 55_000_000 and max(slices) < (1 << 20) + len(tag)


def test_one_large_file_is_parsed_by_many_tasks(spark, monkeypatch):
    body = "".join(f'<Record type="A" value="{i}" note="{i * 7919}"/>' for i in range(20_000))
    files = _files(spark, [("/in/subject=5/a/export.xml", f"<HealthData>{body}</HealthData>".encode())])
    monkeypatch.setattr(exports.cut_text, "__defaults__", (1 << 14,))
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    usual = spark.conf.get(least)
    try:
        spark.conf.set(least, "1k")
        rows = exports.parse_rows(files).withColumn("task", F.spark_partition_id())
        values = [(r["task"], r["values"][1]) for r in exports.tags_of(rows, "Record").select("task", "values").collect()]
    finally:
        spark.conf.set(least, usual)
    assert sorted(int(v) for _, v in values) == list(range(20_000))
    assert len({task for task, _ in values}) > 3


def test_attributes_whose_names_collide_get_their_own_columns(spark):
    text = '<HealthData><Record value="1" Value="2" path="3" subject_id="4"/></HealthData>'
    raw = exports.raw_records(exports.parse_exports(_files(spark, [("/in/subject=5/a/export.xml", text.encode())])))
    assert raw.first().asDict() == {
        "subject_id": 5, "path": "/in/subject=5/a/export.xml", "value": "1", "Value_2": "2", "path_2": "3", "subject_id_2": "4",
    }


def test_profiles_and_workouts(spark):
    text = BODY.replace("</Correlation>", "</Correlation><Workout duration=' 5 '><WorkoutEvent duration='9'/></Workout>")
    parsed = exports.parse_exports(_files(spark, [("/subject=3/export.xml", (DTD + text).encode()), ("/subject=4/export.xml", b"")]))
    profiles = {r["path"]: r for r in exports.export_profiles(parsed).collect()}
    first = profiles["/subject=3/export.xml"]
    assert (first["export_date"], first["locale"]) == ("2024-01-01 00:00:00 -0500", "en_US")
    assert (first["biological_sex"], first["blood_type"]) == ("HKBiologicalSexFemale", None)
    assert set(profiles["/subject=4/export.xml"].asDict().values()) == {"/subject=4/export.xml", None}
    assert [tuple(r) for r in exports.workouts(parsed).collect()] == [(3, "/subject=3/export.xml", None, " 5 ", None, None)]


def test_refresh_rebuilds_every_table_and_reruns_identically(spark, sf001, scratch):
    from pulseframe.plans import refresh

    warehouse = os.path.join(scratch, "refresh-warehouse")
    first = sorted(tuple(r) for r in refresh.refresh_all_tables(spark, sf001, warehouse).collect())
    heart = sorted(tuple(r) for r in spark.table("dailyAgg_hr_gold").collect())
    second = sorted(tuple(r) for r in refresh.refresh_all_tables(spark, sf001, warehouse).collect())
    assert len(first) == 20 and first == second
    assert sorted(tuple(r) for r in spark.table("dailyAgg_hr_gold").collect()) == heart
    names = {n for n, _ in first}
    assert {"write2bronze", "datatype", "kCal_union", "dailyAgg_hr_gold", "MinuteAgg_HRzone_gold",
            "dailyAgg_mass_move_gold", "heartrate"} <= names
