"""Read a folder of ``.xlsx`` workbooks into one table of non-empty cells.

Spark has no Excel source, so files are read with the ``binaryFile`` source
and decoded on the executors with ``mapInArrow``: each file is opened as a
zip archive, its sheets are found by name through the workbook index and its
relationships, and each sheet's XML is streamed cell by cell. A file is never
split, and files are decoded in parallel across tasks. A file that can't be
read, or whose name holds no workbook id, adds no cells: it is listed with the
reason among the rejected files, and the others load.

Only the standard library is used on executors (``zipfile``,
``xml.etree.ElementTree``).
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerloom.sources.tables import SHEET_CELLS

# Functions of this module run in Python workers. Pickle them by value so
# executors need not have this package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SHEETS = ("P&L", "Budget FY")
DECODED = StructType([*SHEET_CELLS, *StructType().add("path", StringType()).add("reject_reason", StringType())])

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_WORKBOOK_ID = re.compile(r"^([0-9]{1,18})\.xlsx\Z")

_BATCH_ROWS = 8192

# A task takes workbooks of up to so many (compressed) bytes, each counted with what opening it costs.
TASK_BYTES = 4 * 2**20
FILE_COST_BYTES = 64 * 2**10

_ARROW_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("sheet", pa.string()),
        ("row_idx", pa.int32()),
        ("col_idx", pa.int32()),
        ("cell_type", pa.string()),
        ("text", pa.string()),
        ("formula", pa.string()),
        ("path", pa.string()),
        ("reject_reason", pa.string()),
    ]
)

# What a damaged archive, sheet or number raises while it is decoded.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, ArithmeticError, EOFError,
               NotImplementedError, RuntimeError)


def column_index(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _local(tag: str) -> str:
    """Element or attribute name without its namespace (transitional and strict files differ)."""
    return tag.rsplit("}", 1)[-1]


def _children(node: ET.Element, name: str) -> list[ET.Element]:
    return [c for c in node if _local(c.tag) == name]


def _child(node: ET.Element, name: str) -> ET.Element | None:
    for c in node:
        if _local(c.tag) == name:
            return c
    return None


def _descendants(node: ET.Element, name: str) -> list[ET.Element]:
    return [c for c in node.iter() if _local(c.tag) == name]


def _text_of(node: ET.Element) -> str:
    """Text of a string item: its ``<t>`` or its rich-text runs' ``<t>``.

    Phonetic hints (``<rPh>``) also hold ``<t>`` elements but are not part
    of the cell's text, so only direct and run-level ``<t>`` count.
    """
    parts = []
    for child in node:
        if _local(child.tag) == "t":
            parts.append(child.text or "")
        elif _local(child.tag) == "r":
            parts.extend(t.text or "" for t in _children(child, "t"))
    return "".join(parts)


def _relationships(z: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """(id, type, resolved target path) of a part's relationships; [] when it has none."""
    folder, name = posixpath.split(part)
    try:
        rels = ET.fromstring(z.read(posixpath.join(folder, "_rels", f"{name}.rels")))
    except KeyError:
        return []
    out = []
    for r in _descendants(rels, "Relationship"):
        target = r.get("Target") or ""
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
        out.append((r.get("Id"), r.get("Type") or "", path))
    return out


def _workbook_part(z: zipfile.ZipFile) -> str:
    """The main workbook part, found through the package relationships."""
    for _, kind, path in _relationships(z, ""):
        if kind.endswith("/officeDocument"):
            return path
    return "xl/workbook.xml"


def _shared_strings(z: zipfile.ZipFile, book_part: str) -> list[str]:
    for _, kind, path in _relationships(z, book_part):
        if kind.endswith("/sharedStrings"):
            return [_text_of(si) for si in _descendants(ET.fromstring(z.read(path)), "si")]
    try:
        data = z.read(posixpath.join(posixpath.dirname(book_part), "sharedStrings.xml"))
    except KeyError:
        return []
    return [_text_of(si) for si in _descendants(ET.fromstring(data), "si")]


def sheet_paths(z: zipfile.ZipFile, book_part: str | None = None) -> dict[str, str]:
    """Sheet name -> part path inside the archive, via the workbook's relationships."""
    book_part = book_part or _workbook_part(z)
    book = ET.fromstring(z.read(book_part))
    targets = {rid: path for rid, _, path in _relationships(z, book_part)}
    out = {}
    for sheet in _descendants(book, "sheet"):
        rid = next((v for k, v in sheet.attrib.items() if _local(k) == "id" and k.startswith("{")), None)
        if rid in targets:
            out[sheet.get("name")] = targets[rid]
    return out


def plain_number(raw: str | None) -> str | None:
    """A stored number in its shortest decimal form (``1E3`` is ``1000``); other text stays as it is."""
    try:
        number = float(raw)
    except (TypeError, ValueError):
        return raw
    return format(Decimal(repr(number)).normalize(), "f") if math.isfinite(number) else raw


def _cell_value(c: ET.Element, strings: list[str]) -> tuple[str, str | None, str | None]:
    """(cell_type, text, formula) of one ``<c>`` element."""
    t = c.get("t", "n")
    f = _child(c, "f")
    formula = f.text if f is not None else None
    v = _child(c, "v")
    raw = v.text if v is not None else None
    if t == "s":
        return "s", strings[int(raw)] if raw is not None else None, formula
    if t == "inlineStr":
        node = _child(c, "is")
        return "s", _text_of(node) if node is not None else None, formula
    if t == "str":
        return "s", raw, formula
    if t == "e":
        return "e", raw, formula
    if t == "b":
        return "b", None if raw is None else ("TRUE" if raw.strip() == "1" else "FALSE"), formula
    return "n", plain_number(raw), formula


def decode_workbook(content: bytes, sheets: Sequence[str]) -> Iterator[tuple[str, int, int, str, str | None, str | None]]:
    """Yield (sheet, row_idx, col_idx, cell_type, text, formula) for non-empty cells of named sheets.

    A cell is empty when it has neither a value nor a formula. Rows and cells
    without a reference attribute follow the previous one.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book_part = _workbook_part(z)
        paths = sheet_paths(z, book_part)
        wanted = [(name, paths[name]) for name in sheets if name in paths]
        if not wanted:
            return
        strings = _shared_strings(z, book_part)
        for name, path in wanted:
            with z.open(path) as part:
                row_idx = 0
                col_idx = 0
                for event, node in ET.iterparse(part, events=("start", "end")):
                    tag = _local(node.tag)
                    if event == "start" and tag == "row":
                        r = node.get("r")
                        row_idx = int(r) if r else row_idx + 1
                        col_idx = 0
                    elif event == "end" and tag == "c":
                        ref = node.get("r")
                        m = _CELL_REF.match(ref) if ref else None
                        col_idx = column_index(m.group(1)) if m else col_idx + 1
                        has_value = _child(node, "v") is not None or _child(node, "is") is not None
                        has_formula = _child(node, "f") is not None
                        if has_value or has_formula:
                            cell_type, text, formula = _cell_value(node, strings)
                            yield name, row_idx, col_idx, cell_type, text, formula
                        node.clear()
                    elif event == "end" and tag == "row":
                        node.clear()


def workbook_id_of(path: str) -> int | None:
    """The workbook id of a file named ``<workbook_id>.xlsx``; None for other names."""
    m = _WORKBOOK_ID.match(posixpath.basename(path))
    return int(m.group(1)) if m else None


def _decoder(sheets: Sequence[str]):
    sheets = tuple(sheets)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

    def cells_of(book: int, path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        rows = []
        for cell in decode_workbook(content, sheets):
            rows.append((book, *cell, path, None))
            if len(rows) == _BATCH_ROWS:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                book = workbook_id_of(path)
                try:
                    if book is None:
                        raise ValueError("the file name is not <workbook_id>.xlsx")
                    # Complete before anything is passed on: a file loads whole or not at all.
                    found = list(cells_of(book, path, content))
                except _UNREADABLE as error:
                    reason = f"{type(error).__name__}: {error}"
                    found = [batch_of([(book, None, None, None, None, None, None, path, reason)])]
                yield from found

    return decode


def decode_folder(spark: SparkSession, folder: str, sheets: Sequence[str] = DEFAULT_SHEETS) -> DataFrame:
    """Cells of every workbook file in ``folder``, and one row with a ``reject_reason`` for each unreadable file.

    Sheets that are not named are never parsed. The columns are those of the
    cells table, path and reject_reason (NULL for cells).
    Spark's file sources skip files of zero bytes, so those are not listed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInArrow(_decoder(sheets), DECODED)


def cells_in(decoded: DataFrame) -> DataFrame:
    """The cells table (workbook_id, sheet, row_idx, col_idx, cell_type, text, formula) of decoded files."""
    return decoded.where("reject_reason IS NULL").select(SHEET_CELLS.names)


def rejects_in(decoded: DataFrame) -> DataFrame:
    """(path, workbook_id, reject_reason) of each file that could not be loaded."""
    return decoded.where("reject_reason IS NOT NULL").select("path", "workbook_id", "reject_reason")


def scan_workbooks(spark: SparkSession, folder: str, out_path: str,
                   sheets: Sequence[str] = DEFAULT_SHEETS) -> tuple[DataFrame, DataFrame]:
    """Decode every workbook in ``folder`` once into ``out_path``; returns its cells and the rejected files.

    ``out_path`` must not exist yet: the scan never replaces a folder it was
    handed. Small files share a task, so a folder of very many needs no task and
    no output file for each; a large workbook has a task of its own and delays no other.
    """
    planning = spark.newSession()
    planning.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
    planning.conf.set("spark.sql.files.openCostInBytes", FILE_COST_BYTES)
    decode_folder(planning, folder, sheets).write.mode("errorifexists").parquet(out_path)
    decoded = spark.read.schema(DECODED).parquet(out_path)
    return cells_in(decoded), rejects_in(decoded)


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, size) of all files right in ``folder``, those of zero bytes too, on any storage Spark can reach."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    rows = [(status.getPath().getName(), status.getLen()) for status in found if status.isFile()]
    return spark.createDataFrame(rows, "file_name string, size long")


def intake_workbooks(spark: SparkSession, folder: str, out_dir: str, sheets: Sequence[str] = DEFAULT_SHEETS) -> DataFrame:
    """Load every readable workbook of an upload folder and account for each file in it.

    Returns one row per file: file_name, workbook_id, status (read or rejected),
    reason and n_cells. A file whose name is not ``<workbook_id>.xlsx`` is rejected
    as ``bad_name`` whatever it holds; a well-named one that can't be opened as a
    workbook, or is empty, as ``unreadable``. A bad file never stops the others.
    The tables ``cells`` and ``rejects`` are written under ``out_dir``, which must
    not hold them yet.
    """
    out = out_dir.rstrip("/")
    cells, _ = scan_workbooks(spark, folder, f"{out}/decoded", sheets)
    decoded = spark.read.schema(DECODED).parquet(f"{out}/decoded")
    per_file = decoded.groupBy(F.substring_index("path", "/", -1).alias("_name")).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("_cells"), F.count("reject_reason").alias("_rejected"))
    book = F.when(F.col("file_name").rlike(_WORKBOOK_ID.pattern.replace(r"\Z", r"\z")),
                  F.regexp_extract("file_name", "^([0-9]+)", 1)).cast("long")
    files = listed_files(spark, folder).withColumn("workbook_id", book).join(
        per_file, F.col("file_name") == F.col("_name"), "left")
    reason = F.when(F.col("workbook_id").isNull(), "bad_name").when(
        (F.col("size") == 0) | (F.col("_rejected") > 0), "unreadable")
    files = files.withColumn("reason", reason).select(
        "file_name", "workbook_id", F.when(F.col("reason").isNull(), "read").otherwise("rejected").alias("status"), "reason",
        F.when(F.col("reason").isNull(), F.coalesce("_cells", F.lit(0))).otherwise(0).cast("long").alias("n_cells"))
    cells.write.parquet(f"{out}/cells")
    files.where("status = 'rejected'").select("file_name", "reason").write.parquet(f"{out}/rejects")
    return files
