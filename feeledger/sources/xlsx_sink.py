"""Write one XLSX workbook per group of rows by filling a template on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import NumericType, StructType

from feeledger.errors import TemplateError
from feeledger.sources import files
from feeledger.sources.task_files import TaskFolder
from feeledger.sources.xlsx_parts import MAX_SHEET_ROWS, Template, column_letters

FIRST_ROW = 2
MOST_LINES = MAX_SHEET_ROWS - FIRST_ROW + 1

_STAGING_FOLDER = "_drafts"
_TEMPLATE_NAME = "_template"
_XML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;"))


def load_template(workbooks_df: DataFrame, sheet: str) -> Template:
    """Load the single workbook in ``workbooks_df`` and validate that its sheet can be filled."""
    rows = workbooks_df.select("content").take(2)
    if len(rows) != 1:
        raise TemplateError(
            "The report template is " + ("ambiguous" if rows else "missing")
        )
    return _parse_template(bytes(rows[0][0] or b""), sheet)


def load_template_file(spark: SparkSession, path: str, sheet: str) -> Template:
    """Load a template from an XLSX file and validate it as in :func:`load_template`."""
    if not files.exists(spark, path):
        raise TemplateError(f"The report template {path} is missing")
    folder, name = files.qualify_path(spark, path).rsplit("/", 1)
    return _parse_template(TaskFolder(f"{folder}/").read(name), sheet)


def write_workbooks(
    lines: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    template: Template,
    folder: str,
) -> int:
    """Write each ``file_name``'s sorted lines below the template header and return the file count.

    ``columns`` map to sheet columns A, B, C and so on. Numeric columns are written as numbers and
    all others as text that is never evaluated as a formula. Spark sorts the lines and renders them
    as XML, and each task streams them into one file at a time. The job fails if a file exceeds
    ``MOST_LINES`` lines. Tasks read the template from a copy in the output folder, so its size is
    not limited.
    """
    spark = lines.sparkSession
    folder = files.qualify_path(spark, folder)
    files.make_folder(spark, f"{folder}/{_STAGING_FOLDER}")
    sheet = template.sheet
    TaskFolder(folder).write(_TEMPLATE_NAME, template.content, _STAGING_FOLDER)

    def iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_name"])
            rows = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["markup"]
            )
            yield from zip(
                runs.values.to_pylist(), pc.binary_join(rows, "").to_pylist()
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(folder)
        task_template = Template.parse(target.read(_TEMPLATE_NAME), sheet)
        for name, chunks in groupby(iter_row_chunks(batches), itemgetter(0)):
            target.write(
                name,
                task_template.filled(map(itemgetter(1), chunks), len(columns)),
                _STAGING_FOLDER,
            )
            yield pa.record_batch({"file_name": [name]})

    line_no = col("_line_no")
    sheet_row = when(line_no <= MOST_LINES, line_no + (FIRST_ROW - 1)).otherwise(
        raise_error(format_string("%s has more lines than a sheet holds", "file_name"))
    )
    file_window = Window.partitionBy("file_name").orderBy(*order_by)
    return (
        lines.withColumn("_line_no", F.row_number().over(file_window))
        .sortWithinPartitions("file_name", "_line_no")
        .withColumn("_sheet_row", sheet_row.cast("string"))
        .select(
            "file_name",
            _build_row_xml(lines.select(*columns).schema, template).alias("markup"),
        )
        .mapInArrow(write_partition, "file_name string")
        .count()
    )


def _parse_template(content: bytes, sheet: str) -> Template:
    try:
        return Template.parse(content, sheet)
    except Exception as error:
        raise TemplateError(f"The report template is unusable: {error}") from error


def _build_row_xml(schema: StructType, template: Template) -> Column:
    """Render a line as a ``<row>`` element with the template's styles, omitting null cells."""
    row_number = col("_sheet_row")
    cells = []
    for index, field in enumerate(schema):
        letters = column_letters(index)
        style = f' s="{template.styles[letters]}"' if letters in template.styles else ""
        value = col(field.name).cast("string")
        if isinstance(field.dataType, NumericType):
            prefix, suffix = f'"{style}><v>', "</v></c>"
        else:
            prefix = f'"{style} t="inlineStr"><is><t xml:space="preserve">'
            suffix = "</t></is></c>"
            for character, escape in _XML_ESCAPES:
                value = replace(value, lit(character), lit(escape))
        cells.append(
            concat(lit(f'<c r="{letters}'), row_number, lit(prefix), value, lit(suffix))
        )
    return concat_ws("", lit('<row r="'), row_number, lit('">'), *cells, lit("</row>"))
