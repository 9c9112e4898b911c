"""Reading one very large CSV file in many tasks, line breaks inside quotes included.

Spark hands out a text file in blocks of whole lines, but whether a line starts
a record depends on all quotes before it. So every block is first read under
both assumptions, that it starts a record and that it starts inside a quoted
field, and says how it would end in either case. One pass over these answers,
a row for each block, settles how every block really starts. Then each block is
parsed on its own. A record that crosses a block's end comes out as pieces, at
most two for each block, which are put together and parsed last. No task holds
more of the file than a batch of lines and one record.

Quotes count as Python's ``csv`` module counts them: a field is quoted when it
begins with a quote, and a quote further inside an unquoted field is text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.csv import null_na_tokens
from basketry.operators.ranking import stage_table
from basketry.sources.exports import column_names

ROWS_PER_BATCH = 4096
_BLOCK_SCHEMA = "block long, from_outside boolean, from_inside boolean"
_RECORD_SCHEMA = "block long, header boolean, fields array<string>, piece string, opens boolean"
_RECORD_ARROW = pa.schema([("block", pa.int64()), ("header", pa.bool_()), ("fields", pa.list_(pa.string())),
                           ("piece", pa.string()), ("opens", pa.bool_())])


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is still open after ``line``, given whether one is open before it."""
    at = 0
    while True:
        if not inside:
            if line.startswith('"', at):
                inside, at = True, at + 1
                continue
        else:
            at = line.find('"', at)
            if at < 0:
                return True
            if line.startswith('"', at + 1):
                at += 2
                continue
            inside = False
        at = line.find(",", at) + 1
        if not at:
            return False


def parse_record(text: str) -> list[str]:
    """The fields of one record, which may hold line breaks inside quotes."""
    text = text.removesuffix("\r")
    if '"' not in text:
        return text.split(",")
    fields, at = [], 0
    while True:
        value = ""
        if text.startswith('"', at):
            at += 1
            while True:
                end = text.find('"', at)
                value += text[at:] if end < 0 else text[at:end]
                at = len(text) if end < 0 else end + 1
                if end < 0 or not text.startswith('"', at):
                    break
                value, at = value + '"', at + 1
        comma = text.find(",", at)
        fields.append(value + (text[at:] if comma < 0 else text[at:comma]))
        if comma < 0:
            return fields
        at = comma + 1


def _block_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str]]]:
    """A partition's lines, batch by batch, cut where another block of the file begins."""
    for batch in batches:
        blocks, lines, begin = batch.column("block").to_pylist(), batch.column("value").to_pylist(), 0
        for k in range(1, len(blocks) + 1):
            if k == len(blocks) or blocks[k] != blocks[begin]:
                yield blocks[begin], lines[begin:k]
                begin = k


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block ends, for both ways that it may start; a line without quotes changes neither."""
    ends: dict[int, list[bool]] = {}
    for block, lines in _block_parts(batches):
        state = ends.setdefault(block, [False, True])
        for line in lines:
            if '"' in line:
                state[:] = [ends_inside(line, inside) for inside in state]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(ends), pa.int64()), *(pa.array([e[k] for e in ends.values()], pa.bool_()) for k in (0, 1))],
        ["block", "from_outside", "from_inside"])


class _Block:
    """Puts the lines of one block together to records."""

    def __init__(self, number: int, inside: bool):
        self.number = number
        self._inside = self._continues = inside
        self._lines: list[str] = []

    def _piece(self) -> dict:
        """The lines held, as a piece of a record that does not lie in this block alone."""
        row = {"block": self.number, "piece": "\n".join(self._lines), "opens": not self._continues}
        self._lines, self._continues = [], False
        return row

    def add(self, lines: list[str]) -> Iterator[dict]:
        for line in lines:
            self._lines.append(line)
            if '"' in line:
                self._inside = ends_inside(line, self._inside)
            if self._inside:
                continue
            if self._continues:
                yield self._piece()
                continue
            text, self._lines = "\n".join(self._lines), []
            if text.strip(" \t\r"):
                yield {"block": self.number, "fields": parse_record(text)}

    def close(self) -> Iterator[dict]:
        if self._lines:
            yield self._piece()


def _block_rows(inside: frozenset[int], batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    current = None
    for number, lines in _block_parts(batches):
        if current is None or current.number != number:
            if current:
                yield from current.close()
            current, header = _Block(number, number in inside), number == 0
        if header:
            lines[0] = lines[0].removeprefix("\ufeff")
        for row in current.add(lines):
            yield row | {"header": header}
            header = False
    if current:
        yield from current.close()


def _parse_blocks(inside: frozenset[int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for row in _block_rows(inside, batches):
        rows.append(row)
        if len(rows) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)


def _parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([parse_record(t) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))], ["fields"])


def _blocks_inside(ends: DataFrame) -> frozenset[int]:
    """The blocks that start inside a quoted field; ``ends`` has one row for each block."""
    found, inside = [], False
    for row in ends.orderBy("block").collect():
        if inside:
            found.append(row.block)
        inside = row.from_inside if inside else row.from_outside
    return frozenset(found)


def read_large_csv(spark: SparkSession, path: str, integer_columns: Sequence[str] = ()) -> DataFrame:
    """The data rows of one CSV file of any size, under the names of its header.

    Columns are text, or integers where named; fields equal to an NA token are
    NULL, and short rows end in NULLs. Raises ``ValueError`` when the file has no
    header or a row has more fields than it. The parsed rows are stored once in
    the shared checkpoint folder; their order is not kept.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_block_start").alias("block"), "value"))
    inside = _blocks_inside(lines.mapInArrow(_block_ends, _BLOCK_SCHEMA))
    stored = stage_table(lines.mapInArrow(functools.partial(_parse_blocks, inside), _RECORD_SCHEMA), "csv-records")
    header = stored.where("header").first()
    if header is None or header.fields is None:
        raise ValueError(f"{path} has no header")

    # At most two pieces for each block, so a single task can number them.
    order = Window.orderBy("block", "opens")
    pieces = stored.where("piece IS NOT NULL").withColumn("_record", F.sum(F.col("opens").cast("int")).over(order))
    joined = pieces.groupBy("_record").agg(F.array_sort(F.collect_list(F.struct("block", "piece"))).alias("_pieces"))
    crossing = joined.select(F.array_join("_pieces.piece", "\n").alias("text")).mapInArrow(_parse_joined, "fields array<string>")
    rows = stored.where("fields IS NOT NULL AND NOT coalesce(header, false)").select("fields").union(crossing)
    width = len(header.fields)
    if not rows.where(F.size("fields") > width).isEmpty():
        raise ValueError(f"{path} has a row with more than {width} fields")
    values = rows.select(null_na_tokens(F.col("fields")).alias("fields"))
    cells = {name: F.get("fields", F.lit(j)) for j, name in column_names(header.fields).items()}
    return values.select(*[(F.trim(cell).try_cast("bigint") if name in integer_columns else cell).alias(name)
                           for name, cell in cells.items()])
