"""Reading health-data export files (zipped or plain XML) into rows, one per XML element.

A file is cut into slices of a few megabytes, and the slices of all files are parsed in parallel, so
one large export keeps many tasks busy. An archive is inflated piece by piece on the way, and its text
is never held whole. Every slice begins where a record or its like does, outside of comments and CDATA
sections. As ``<`` cannot stand inside a well-formed tag, each tag lies in one slice, with the record that
it belongs to, and the rows are the same for any slice size. Memory per task is bounded by the file as
stored, a slice and the longest comment or record.

The parse is stored once below the warehouse folder. The raw records, workouts, profiles, attribute list,
per-file counts and the quarantine of rejected tags are all read from it.

Elements give rows at any depth (records inside ``Correlation`` too), each with its own attributes and
with entities decoded. A tag that repeats an attribute name, is interrupted by another tag or is cut off
by the end of the file is rejected and counted, not guessed at. The inline DTD is skipped unread:
scanning starts at the ``HealthData`` root tag.
"""

from __future__ import annotations

import functools
import io
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions.values import numeric_value
from pulseframe.sources.tables import default_warehouse, new_version_path

# Member of an export archive that holds the XML.
EXPORT_MEMBER = "apple_health_export/export.xml"

# Raw attribute columns in the order the raw table lists them; names found beyond these
# follow in alphabetical order.
RAW_ATTRIBUTE_ORDER = (
    "type",
    "sourceName",
    "sourceVersion",
    "unit",
    "creationDate",
    "startDate",
    "endDate",
    "value",
    "device",
    "note",
)
RECORD_ATTRIBUTES = RAW_ATTRIBUTE_ORDER[:-1]
WORKOUT_ATTRIBUTES = ("workoutActivityType", "duration", "startDate", "endDate")

# Manifest columns and the attribute of the ``Me`` element that holds each.
CHARACTERISTICS = {
    "date_of_birth": "HKCharacteristicTypeIdentifierDateOfBirth",
    "biological_sex": "HKCharacteristicTypeIdentifierBiologicalSex",
    "blood_type": "HKCharacteristicTypeIdentifierBloodType",
    "skin_type": "HKCharacteristicTypeIdentifierFitzpatrickSkinType",
    "cardio_medications": "HKCharacteristicTypeIdentifierCardioFitnessMedicationsUse",
}

ROOT_TAG = "HealthData"
RECORD_TAG = "Record"
WORKOUT_TAG = "Workout"
SUMMARY_TAG = "ActivitySummary"
METADATA_TAG = "MetadataEntry"
PARSED_TAGS = (ROOT_TAG, "ExportDate", "Me", RECORD_TAG, WORKOUT_TAG, SUMMARY_TAG)
SLICE_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20

SLICE_SCHEMA = "path string, start long, last boolean, text binary"
METADATA_SCHEMA = ", ".join(f"{c} string" for c in ("path", *RECORD_ATTRIBUTES, "metadata_key", "metadata_value"))
PARSE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("names", T.ArrayType(T.StringType())),
        T.StructField("values", T.ArrayType(T.StringType())),
        T.StructField("reason", T.StringType()),
        T.StructField("tag_offset", T.LongType()),
        T.StructField("tag_text", T.StringType()),
        T.StructField("closed", T.BooleanType()),
    ]
)

_ROOT_START = re.compile(rb"<HealthData[\s/>]")
_HIDING = re.compile(rb"<!--|<!\[CDATA\[")
_HIDDEN_UNTIL = {b"<!--": b"-->", b"<![CDATA[": b"]]>"}
# Slices begin at one of these, so that a record and what it contains stay together.
_BORDER = re.compile(rb"<(?:Record|Correlation|Workout|ActivitySummary)[\s/>]")
_LONGEST_OPENING = 17
_ATTRIBUTE = r"([^\s=/><]+)\s*=\s*(?:\"([^\"<]*)\"|'([^'<]*)')"
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_ENTITY = re.compile(r"&(#x[0-9A-Fa-f]+|#[0-9]+|lt|gt|amp|quot|apos);")
_NAMED = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}
_WHITESPACE = re.compile(r"\r\n|[\r\n\t]")


def _decode_entity(m: re.Match) -> str:
    ref = m.group(1)
    if ref.startswith("#x"):
        return chr(int(ref[2:], 16))
    if ref.startswith("#"):
        return chr(int(ref[1:]))
    return _NAMED[ref]


def attribute_value(raw: str) -> str:
    """An attribute value as an XML reader reports it: literal tabs and line ends become
    spaces, then character and entity references are decoded. Two references to the halves of a
    surrogate pair give one character. A reference to no character raises ValueError."""
    if "&" not in raw and raw.isprintable():
        return raw
    try:
        text = _ENTITY.sub(_decode_entity, _WHITESPACE.sub(" ", raw))
        return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16")
    except OverflowError as error:
        raise ValueError(str(error)) from error


def export_chunks(path: str, content: bytes) -> Iterator[bytes]:
    """The XML of one export file, a piece at a time: the archive's export member, or the file itself."""
    if content[:4] == b"PK\x03\x04" or path.lower().endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if EXPORT_MEMBER not in archive.namelist():
                raise ValueError(f"export archive {path} has no member {EXPORT_MEMBER}")
            with archive.open(EXPORT_MEMBER) as member:
                while chunk := member.read(CHUNK_BYTES):
                    yield chunk
    else:
        for start in range(0, len(content), CHUNK_BYTES):
            yield content[start : start + CHUNK_BYTES]


def _next_border(text: bytes, outside: int, least: int) -> tuple[int | None, int]:
    """The first start of a record or its like from ``least`` on that no comment or CDATA section hides, if there is one yet.

    ``outside`` is a place outside of them; the second result is a later one to go on from.
    """
    while True:
        border = _BORDER.search(text, max(outside, least))
        opening = _HIDING.search(text, outside, border.start() if border else len(text))
        if opening is None:
            return (border.start(), outside) if border else (None, max(outside, len(text) - _LONGEST_OPENING))
        closing = text.find(_HIDDEN_UNTIL[opening.group()], opening.end())
        if closing < 0:
            return None, opening.start()
        outside = closing + 3


def cut_text(chunks: Iterable[bytes], size: int = SLICE_BYTES) -> Iterator[tuple[int, bool, bytes]]:
    """Slices of an export's XML from its root tag on, as (first byte, whether it is the last, text)."""
    held, start, outside, found_root = b"", 0, 0, False
    for chunk in chunks:
        held += chunk
        if not found_root:
            root = _ROOT_START.search(held)
            found_root = root is not None
            skipped = root.start() if found_root else max(0, len(held) - len(ROOT_TAG) - 1)
            held, start = held[skipped:], start + skipped
        while found_root:
            border, outside = _next_border(held, outside, size)
            if border is None:
                break
            yield start, False, held[:border]
            held, start, outside = held[border:], start + border, 0
    yield start, True, held if found_root else b""


@functools.cache
def _markup(elements: tuple[str, ...]) -> re.Pattern:
    """Comments, CDATA sections, the closing root tag, and start tags of the elements as far as they are well formed."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
        rf"|</\s*(?P<closed>{ROOT_TAG})\s*>"
        rf"|<(?P<element>{'|'.join(elements)})(?=[\s/><]|\Z)(?P<attributes>(?:\s+{_ATTRIBUTE})*)(?P<end>\s*/?>)?",
        re.DOTALL,
    )


def scan_tags(text: str, elements: tuple[str, ...] = (RECORD_TAG,), last: bool = True) -> Iterator[tuple]:
    """The start tags of some elements in one slice of XML.

    Yields ``("tag", element, names, values)`` per well-formed one, ``("rejected", element, reason, offset,
    tag_text)`` per other one, and finally ``("end", closed)`` telling whether the closing root tag was found.
    """
    closed = False
    for found in _markup(elements).finditer(text):
        element, start = found["element"], found.start()
        if element is None:
            closed = closed or found["closed"] is not None
            continue
        if found["end"] is None:
            following = text.find("<", found.end())
            upto = len(text) if following < 0 else following
            end = text.find(">", found.end(), upto)
            cut_off = last and end < 0 and following < 0
            reason = "cut off by end of file" if cut_off else "malformed tag"
            yield "rejected", element, reason, start, text[start : upto if end < 0 else end + 1]
            continue
        pairs = _ATTRIBUTES.findall(found["attributes"])
        names = [name for name, _, _ in pairs]
        if len(set(names)) != len(names):
            yield "rejected", element, "repeated attribute", start, found.group()
            continue
        try:
            values = [attribute_value(double or single) for _, double, single in pairs]
        except ValueError:
            yield "rejected", element, "invalid character reference", start, found.group()
            continue
        yield "tag", element, names, values
    yield "end", closed


def unique_attributes(text: str) -> dict[str, str] | None:
    """The attributes of a well-formed tag; None if one is repeated or refers to no character."""
    pairs = _ATTRIBUTES.findall(text)
    try:
        found = {name: attribute_value(double or single) for name, double, single in pairs}
    except ValueError:
        return None
    return found if len(found) == len(pairs) else None


_ANY_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|</\s*(?P<closing>[^\s>]+)"
    rf"|<(?P<element>[^\s/><!?]+)(?P<attributes>(?:\s+{_ATTRIBUTE})*)(?P<end>\s*/?>|[^<>]*>?)",
    re.DOTALL,
)


def scan_metadata(text: str) -> Iterator[tuple[dict[str, str], dict[str, str]]]:
    """The attributes of each record in a slice together with those of each metadata entry directly inside it."""
    around: list[tuple[str, dict[str, str] | None]] = []
    for found in _ANY_TAG.finditer(text):
        if closing := found["closing"]:
            names = [name for name, _ in around]
            if closing in names:
                del around[len(names) - 1 - names[::-1].index(closing) :]
            continue
        element = found["element"]
        if element is None or (element != RECORD_TAG and not around):
            continue  # a comment, or outside of records, where it does not matter what is open
        well_formed = found["end"].strip() in (">", "/>")
        attributes = unique_attributes(found["attributes"]) if well_formed and element in (RECORD_TAG, METADATA_TAG) else None
        if element == METADATA_TAG and attributes is not None:
            parent, record = around[-1]
            if parent == RECORD_TAG and record is not None:
                yield record, attributes
        if element == RECORD_TAG:
            around = []  # records do not contain each other; one that is still open was never closed
        if not found["end"].endswith("/>"):
            around.append((element, attributes))


def _parse_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in METADATA_SCHEMA.split(", ")]
    for batch in batches:
        for path, data in zip(batch.column("path"), batch.column("text")):
            rows = [
                (path.as_py(), *map(record.get, RECORD_ATTRIBUTES), entry.get("key"), entry.get("value"))
                for record, entry in scan_metadata(data.as_py().decode("utf-8", errors="replace"))
            ]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names)


def record_metadata(files: DataFrame) -> DataFrame:
    """One row per metadata entry of a record: where it is from, the record's attributes, and the entry's key and value."""
    return cut_files(files).mapInArrow(_parse_metadata, METADATA_SCHEMA).select(subject_of_path().alias("subject_id"), "*")


def _cut_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path = path.as_py()
            for start, last, text in cut_text(export_chunks(path, content.as_py())):
                columns = [pa.array([path]), pa.array([start]), pa.array([last]), pa.array([text], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "start", "last", "text"])


def _parse_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = PARSE_SCHEMA.fieldNames()
    strings = pa.list_(pa.string())
    types = [pa.string(), pa.string(), pa.string(), strings, strings, pa.string(), pa.int64(), pa.string(), pa.bool_()]
    for batch in batches:
        for path, start, last, data in zip(*(batch.column(c) for c in ("path", "start", "last", "text"))):
            path, text, rows = path.as_py(), data.as_py().decode("utf-8", errors="replace"), []
            for kind, *found in scan_tags(text, PARSED_TAGS, last.as_py()):
                if kind == "tag":
                    order = start.as_py() + len(rows) if found[0] == SUMMARY_TAG else None
                    rows.append((path, kind, *found, None, order, None, None))
                elif kind == "rejected":
                    element, reason, at, tag = found
                    offset = start.as_py() + len(text[:at].encode())
                    rows.append((path, kind, element, None, None, reason, offset, tag, None))
                else:
                    rows.append((path, kind, None, None, None, None, None, None, found[0]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_export_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Export files under a path glob as (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").load(pattern)


def cut_files(files: DataFrame) -> DataFrame:
    """The slices of export files, spread over all tasks whichever file they come from."""
    # Ship the parser with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    slices = files.select("path", "content").repartition("path").mapInArrow(_cut_files, SLICE_SCHEMA)
    return slices.repartition("path", "start")


def parse_rows(files: DataFrame) -> DataFrame:
    """The parse of export files: a row per element, per rejected tag and per slice.

    The ``tag_offset`` of an activity summary only tells its order within the file.
    """
    return cut_files(files).mapInArrow(_parse_slices, PARSE_SCHEMA)


def parse_exports(files: DataFrame) -> DataFrame:
    """The stored parse of export files.

    It is written as Parquet below the warehouse folder, so each file is parsed once however many
    outputs read it, and a lost executor costs no second parse.
    """
    spark = files.sparkSession
    stored = new_version_path(default_warehouse(spark), "parsed_exports")
    parse_rows(files).write.parquet(stored)
    return spark.read.schema(PARSE_SCHEMA).parquet(stored)


def subject_of_path(path: str = "path") -> F.Column:
    """The person number written as ``subject=<n>`` in an export path."""
    return F.regexp_extract(F.col(path), r"subject=(\d+)", 1).try_cast("bigint")


def tags_of(parsed: DataFrame, element: str) -> DataFrame:
    """The well-formed tags of one element."""
    return parsed.where((F.col("kind") == "tag") & (F.col("element") == element))


def discover_attributes(parsed: DataFrame, element: str = RECORD_TAG) -> DataFrame:
    """Each attribute name on an element, with the records and files carrying it."""
    names = tags_of(parsed, element).select("path", F.explode("names").alias("attribute"))
    return names.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("path").alias("files")
    )


def attribute_columns(found: Iterable[str], usual: Sequence[str] = RAW_ATTRIBUTE_ORDER) -> dict[str, str]:
    """The column of each attribute: the usual ones in their order, then the rest alphabetically.

    Column names ignore case. An attribute whose name is taken, by ``subject_id``, ``path``, a usual
    attribute or one before it, gets the first free number behind its name, such as ``Value_2``.
    """
    found = set(found)
    taken = {"subject_id", "path", *(name.lower() for name in usual)}
    columns = {name: name for name in usual if name in found}
    for name in sorted(found - set(usual)):
        column, number = name, 1
        while column.lower() in taken:
            number += 1
            column = f"{name}_{number}"
        taken.add(column.lower())
        columns[name] = column
    return columns


def element_rows(parsed: DataFrame, element: str, usual: Sequence[str], always: Sequence[str] = ()) -> DataFrame:
    """One row per tag of an element: subject_id, path and one text column per attribute name found.

    Attributes in ``always`` have a column even if no tag carries them. The attribute names are a short list
    gathered by a distributed aggregation; only that list reaches the driver.
    """
    found = [r[0] for r in discover_attributes(parsed, element).select("attribute").collect()]
    attributes = F.map_from_arrays("names", "values")
    columns = attribute_columns([*found, *always], usual)
    return tags_of(parsed, element).select("path", attributes.alias("attributes")).select(
        subject_of_path().alias("subject_id"),
        "path",
        *[F.col("attributes")[name].alias(column) for name, column in columns.items()],
    )


def raw_records(parsed: DataFrame) -> DataFrame:
    """One row per Record with every attribute as text."""
    return element_rows(parsed, RECORD_TAG, RAW_ATTRIBUTE_ORDER)


def workouts(parsed: DataFrame) -> DataFrame:
    """One row per Workout with every attribute as text."""
    return element_rows(parsed, WORKOUT_TAG, WORKOUT_ATTRIBUTES, WORKOUT_ATTRIBUTES)


def activity_summaries(parsed: DataFrame) -> DataFrame:
    """Per ActivitySummary with a valid day: path, day, the phone's own active energy, and its order within the file."""
    attributes = F.map_from_arrays("names", "values")
    date = attributes["dateComponents"]
    day = F.when(date.rlike(r"^\d{4}-\d{2}-\d{2}$"), date.try_cast("date"))
    energy = numeric_value(attributes["activeEnergyBurned"])
    found = tags_of(parsed, SUMMARY_TAG).select("path", day.alias("day"), energy.alias("summary_kcal"), F.col("tag_offset").alias("place"))
    return found.where("day IS NOT NULL")


def export_profiles(parsed: DataFrame) -> DataFrame:
    """Per file: the export's date and locale and the person's characteristics, all as text."""
    attributes = F.map_from_arrays("names", "values")

    def carried(element: str, attribute: str) -> F.Column:
        is_tag = (F.col("kind") == "tag") & (F.col("element") == element)
        return F.max(F.when(is_tag, attributes[attribute]))

    heads = parsed.where("kind = 'end' OR (kind = 'tag' AND element NOT IN ('Record', 'Workout'))")
    return heads.groupBy("path").agg(
        carried("ExportDate", "value").alias("export_date"),
        carried(ROOT_TAG, "locale").alias("locale"),
        *(carried("Me", attribute).alias(column) for column, attribute in CHARACTERISTICS.items()),
    )


def with_usual_columns(raw: DataFrame) -> DataFrame:
    """Adds the usual attributes that no record carries, as NULL text, for jobs that read them by name."""
    return raw.withColumns({a: F.lit(None).cast("string") for a in RAW_ATTRIBUTE_ORDER if a not in raw.columns})


def corrupt_records(parsed: DataFrame) -> DataFrame:
    """Per file: records landed, Record tags rejected and whether the text was truncated."""
    is_record = F.col("element") == RECORD_TAG
    return parsed.groupBy("path").agg(
        F.count_if((F.col("kind") == "tag") & is_record).alias("records"),
        F.count_if((F.col("kind") == "rejected") & is_record).alias("corrupt"),
        (~F.bool_or(F.coalesce("closed", F.lit(False)))).alias("truncated"),
    )


def rejected_tags(parsed: DataFrame) -> DataFrame:
    """The quarantine: each rejected Record tag with its file, byte offset, reason and text."""
    return parsed.where((F.col("kind") == "rejected") & (F.col("element") == RECORD_TAG)).select(
        "path", F.col("tag_offset").alias("offset"), "reason", F.col("tag_text").alias("tag")
    )
