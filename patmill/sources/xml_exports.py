"""Raw export XML to patent records, with Spark's built-in XML parser.

Each input row holds one ``<Family>`` element. ``from_xml`` parses it on the
executors against an explicit schema (no inference) and the ``Patent``
children are exploded with their position. Repeated scalar elements are read
as arrays so the first one wins; containers are structs, so an absent
container (NULL struct) stays distinct from an empty one (struct with a NULL
list). Surrounding white space is kept, entities are decoded, and unknown
elements are ignored because they are not in the schema.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patmill.functions.xml_text import as_utf8, expanded_families_of, families_of, xml_problem


S = T.StringType()


def _many(tag: str, element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(tag, T.ArrayType(element))])


_TEXT_WITH_LANG = T.StructType([T.StructField("_lang", S), T.StructField("_VALUE", S)])
_PARTY = T.StructType([T.StructField("Name", T.ArrayType(S)), T.StructField("Address", T.ArrayType(S))])
_PRIORITY = T.StructType([T.StructField("Number", T.ArrayType(S)), T.StructField("Date", T.ArrayType(S))])

PATENT_XML = T.StructType([
    T.StructField("_pn", S),
    T.StructField("CountryCode", T.ArrayType(S)),
    T.StructField("KindCode", T.ArrayType(S)),
    T.StructField("PublicationDate", T.ArrayType(S)),
    T.StructField("Titles", _many("Title", _TEXT_WITH_LANG)),
    T.StructField("Abstracts", _many("Abstract", _TEXT_WITH_LANG)),
    T.StructField("Descriptions", _many("Description", T.StructType([T.StructField("_lang", S)]))),
    T.StructField("Priorities", _many("Priority", _PRIORITY)),
    T.StructField("AssigneeDetails", _many("Assignee", _PARTY)),
    T.StructField("InventorDetails", _many("Inventor", _PARTY)),
    T.StructField("IPCs", _many("IPC", S)),
    T.StructField("CPCs", _many("CPC", S)),
])
CORRUPT = "_corrupt_record"
FAMILY_XML = T.StructType([T.StructField("Patent", T.ArrayType(PATENT_XML)), T.StructField(CORRUPT, S)])

# Exports carry raw control characters in text (NUL, other C0 controls, CR),
# which XML 1.0 parsers reject or rewrite. Before parsing, each becomes the
# escape character and a letter, and the escape character itself becomes a
# pair too, so restoring returns every text value exactly as exported.
RAW_CONTROLS = "".join(chr(c) for c in list(range(0x00, 0x09)) + [0x0B, 0x0C, 0x0D] + list(range(0x0E, 0x20)))
CONTROL_CODES = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcd"
ESCAPE = "\uf8ff"
ESCAPE_CODE = "~"

# The parser drops text made only of white space. Before parsing, such text of
# an element whose text is read gets this pair in front; restoring deletes it.
BLANK_CODE = "_"
TEXT_ELEMENTS = ["Title", "Abstract", "Description", "CountryCode", "KindCode", "PublicationDate",
                 "Number", "Date", "Name", "Address", "IPC", "CPC"]
_NAMES = "|".join(TEXT_ELEMENTS)
_ATTRIBUTES = r"""(?:\s(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)?"""
_BLANK_TEXT = rf"(<({_NAMES}){_ATTRIBUTES}(?<!/)>)(\s+</\2\s*>)"

# A text element holding markup: its start tag, its content, its end tag and what follows.
_TEXT_START = rf"(?=<(?:{_NAMES})[\s>])"
_MARKED_UP = rf"(?s)^(<({_NAMES}){_ATTRIBUTES}(?<!/)>)([^<]*+<(?!/\2\s*>).*?)(</\2\s*>.*)$"
_MARKUP = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->|<\?.*?\?>|</?[^<>]+>"

# ``patent_pos`` of the row that stands for a family that is not well-formed.
UNREADABLE = -1

# Parser options: keep white space around text exactly as exported.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "attributePrefix": "_", "valueTag": "_VALUE"}


def _protect(xml: Column) -> Column:
    """Family XML ready for the parser: controls escaped, text elements without inner markup."""
    safe = F.replace(xml, F.lit(ESCAPE), F.lit(ESCAPE + ESCAPE_CODE))
    safe = F.regexp_replace(safe, r"([\x00-\x08\x0B-\x0D\x0E-\x1F])", ESCAPE + "$1")
    safe = F.translate(safe, RAW_CONTROLS, CONTROL_CODES)
    plain = F.array_join(F.transform(F.split(safe, _TEXT_START), _without_markup), "")
    return F.regexp_replace(plain, _BLANK_TEXT, "$1" + ESCAPE + BLANK_CODE + "$3")


def _without_markup(part: Column) -> Column:
    """Drop tags and comments inside the text element that ``part`` starts with; their text stays."""
    group = lambda i: F.regexp_extract(part, _MARKED_UP, i)
    return F.when(part.rlike(_MARKED_UP),
                  F.concat(group(1), F.regexp_replace(group(3), _MARKUP, "$1"), group(4))).otherwise(part)


def _restore(v: Column) -> Column:
    """Undo the escapes of ``_protect`` in parsed text."""
    def decoded(piece: Column) -> Column:
        code = F.substring(piece, 1, 1)
        # ``translate`` reads NUL in its replacement as "delete", so NUL is put back on its own.
        char = (F.when(code == CONTROL_CODES[0], F.lit(RAW_CONTROLS[0]))
                .otherwise(F.translate(code, CONTROL_CODES[1:] + ESCAPE_CODE + BLANK_CODE,
                                       RAW_CONTROLS[1:] + ESCAPE)))
        return F.concat(char, F.substr(piece, F.lit(2)))

    pieces = F.split(v, ESCAPE)
    escaped = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), decoded)
    return F.when(v.contains(ESCAPE), F.concat(pieces[0], F.array_join(escaped, ""))).otherwise(v)


def _first(arr: Column) -> Column:
    """First repeated element's text; an empty element reads as ``''``."""
    return _restore(F.get(arr, 0))


def _text(v: Column) -> Column:
    """Element text; a present element without text is ``''``."""
    return _restore(F.coalesce(v, F.lit("")))


def _list(container: Column, tag: str, item) -> Column:
    """NULL for an absent container, ``[]`` for an empty one, else mapped items."""
    items = container[tag]
    return F.when(container.isNull(), F.lit(None)).otherwise(
        F.transform(F.coalesce(items, F.array()), item) if item else F.coalesce(items, F.array()))


def scan_patent_xml(families: DataFrame, report_unreadable: bool = False) -> DataFrame:
    """One row per ``Patent`` directly inside each family row's ``<Family>``.

    ``families`` has ``file_name``, ``family_pos`` and ``xml``. The result has
    the family's source order plus ``patent_pos`` and the record columns.
    Text of elements inside a title, name or other text element belongs to
    that element's text. A family that is not well-formed gives no row, or
    with ``report_unreadable`` one row of NULLs whose ``patent_pos`` is
    ``UNREADABLE``, so that an import can report it.
    """
    options = {**XML_OPTIONS, "columnNameOfCorruptRecord": CORRUPT}
    keys = [c for c in ("file_idx", "file_name", "family_pos") if c in families.columns]
    parsed = families.select(*keys, F.from_xml(_protect(F.col("xml")), FAMILY_XML, options).alias("_f"))
    return patents_of_families(parsed, keys, report_unreadable)


def read_export_files(spark, paths: list[str], report_unreadable: bool = False) -> DataFrame:
    """Patent records of whole export files, ``<Family>`` elements under any root.

    Files are UTF-8 text cut after each ``</Family>``, so a large file is read
    by several tasks and one malformed family does not hide the others. Each
    family is then read as by ``scan_patent_xml``.

    ``file_idx`` is the position of the file in ``paths``. Each split is read
    in document order, so a family's position is its row ID minus the split's
    smallest row ID, plus the families of the file's earlier splits (by byte
    offset). Only one row per split is aggregated and joined back.
    """
    raw = (spark.read.text(paths, lineSep="</Family>")
           .select(F.input_file_name().alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_rid"),
                   F.regexp_extract("value", rf"(?s)<Family{_ATTRIBUTES}(?<!/)>.*", 0).alias("xml"))
           .where(F.col("xml") != ""))
    splits = raw.groupBy("file_name", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    index = spark.createDataFrame([(_reader_name(spark, p), i) for i, p in enumerate(paths)],
                                  "file_name string, file_idx int")
    families = (raw.join(splits, ["file_name", "_block"])
                .join(index, "file_name")
                .select("file_idx", "file_name",
                        (F.col("_rid") - F.col("_first") + F.col("_before")).alias("family_pos"),
                        F.concat("xml", F.lit("</Family>")).alias("xml")))
    return scan_patent_xml(families, report_unreadable)


def read_whole_files(spark, paths: list[str]) -> DataFrame:
    """Patent records of export files, none from a file that is not well-formed.

    Such a file gives one row of NULLs whose ``patent_pos`` is ``UNREADABLE``.
    Files are read in the encoding they declare, with the entities they declare.
    Only families directly inside the root count. A file is checked as a whole,
    so one task reads it; ``read_export_files`` spreads a large file over tasks
    but imports what it can of a damaged one. ``file_idx`` is the position in ``paths``.
    """
    index = spark.createDataFrame([(_full_path(spark, p).toString(), i, p) for i, p in enumerate(paths)],
                                  "path string, file_idx int, file_name string")
    plain = [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in paths]  # names are not patterns
    files = spark.read.format("binaryFile").load(plain).select("path", "content")
    families = files.mapInArrow(_families_of_files, "path string, family_pos long, xml string")
    return scan_patent_xml(families.join(index, "path").drop("path"), report_unreadable=True)


def _families_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            data = as_utf8(content.as_py())
            # An unclosed family stands for a damaged file.
            found = (["<Family>"] if xml_problem(data) else
                     expanded_families_of(data) if b"<!DOCTYPE" in data else families_of(data))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py()] * len(found), pa.string()), pa.array(range(len(found)), pa.int64()),
                 pa.array(found, pa.string())], ["path", "family_pos", "xml"])


def malformed_families(families: DataFrame) -> DataFrame:
    """``file_name``, ``family_pos`` and ``problem`` of each row whose ``xml`` is not well-formed."""
    names = ["file_name", "family_pos", "problem"]

    def malformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([xml_problem((x.as_py() or "").encode()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names).filter(found.is_valid())

    return families.select("file_name", F.col("family_pos").cast("long"), "xml").mapInArrow(
        malformed, "file_name string, family_pos long, problem string")


def _full_path(spark, path: str):
    """``path`` with its file system; as text, the ``path`` of a binary file."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = given.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(given)


def _reader_name(spark, path: str) -> str:
    """The full, encoded name under which Spark reports lines of the file at ``path``."""
    return _full_path(spark, path).toUri().toString()


def patents_of_families(parsed: DataFrame, keys: list[str], report_unreadable: bool) -> DataFrame:
    """Record columns of every ``Patent`` of parsed families (column ``_f``)."""
    p = F.col("_p")
    patent = F.col("_f")["Patent"]
    unreadable = F.col("_f")[CORRUPT].isNotNull()
    found = F.when(~unreadable, patent)
    if report_unreadable:
        found = F.when(unreadable, F.array(F.lit(None).cast(PATENT_XML))).otherwise(patent)
    patents = (parsed.select(*keys, unreadable.alias("_bad"), F.posexplode(found).alias("patent_pos", "_p"))
               .withColumn("patent_pos", F.when(F.col("_bad"), UNREADABLE).otherwise(F.col("patent_pos"))))
    lang_text = lambda x: F.struct(_restore(x["_lang"]).alias("lang"), _text(x["_VALUE"]).alias("text"))
    party = lambda x: F.struct(_first(x["Name"]).alias("name"), _first(x["Address"]).alias("address"))
    return patents.select(
        *keys, F.col("patent_pos").cast("int").alias("patent_pos"),
        _restore(p["_pn"]).alias("pn"),
        _first(p["CountryCode"]).alias("country_code"),
        _first(p["KindCode"]).alias("kind_code"),
        _first(p["PublicationDate"]).alias("publication_date"),
        _list(p["Titles"], "Title", lang_text).alias("titles"),
        _list(p["Abstracts"], "Abstract", lang_text).alias("abstracts"),
        _list(p["Descriptions"], "Description", lambda x: _restore(x["_lang"])).alias("description_langs"),
        _list(p["Priorities"], "Priority",
              lambda x: F.struct(_first(x["Number"]).alias("number"), _first(x["Date"]).alias("date")))
        .alias("priorities"),
        _list(p["AssigneeDetails"], "Assignee", party).alias("assignees"),
        _list(p["InventorDetails"], "Inventor", party).alias("inventors"),
        _list(p["IPCs"], "IPC", lambda x: _text(x)).alias("ipcs"),
        _list(p["CPCs"], "CPC", lambda x: _text(x)).alias("cpcs"),
    )
