"""Column expressions for parsing CSV records, and reassembly of multiline records from files read in parallel.

Whether a line break ends a record depends on all preceding quotes. Each line is a transition between two parser
states, outside and inside quotes, and transitions can be composed. Each block of lines is therefore evaluated from
both start states, and a prefix sum over the blocks determines the actual one. A quote opens a quoted value only at
the start of a field, so an unescaped quote elsewhere, as in ``5" disk``, does not merge records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.functions.kernels import group_lines_into_blocks
from fundloom.session import stored

BLOCK_BYTES = 1 << 14

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}(?:"|\z))?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LAST_IN_BLOCK = 1 << 31
_OUTSIDE, _INSIDE = _STATES = (0, 1)


def ends_inside_quotes(text: Column) -> Column:
    """Return whether text that starts at a record boundary ends inside a quoted value."""
    return text.contains('"') & text.rlike(
        rf"\A(?:{_FIELD_PATTERN}[,\r\n])*+{_QUOTED_PATTERN}\z"
    )


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, including empty ones."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields, regardless of the field count."""

    def unquote(field: Column) -> Column:
        quoted_pattern = rf'\A{_QUOTED_PATTERN}"?'
        unescaped = F.replace(
            F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.concat(unescaped, F.regexp_replace(field, quoted_pattern, ""))

    return F.transform(_split_raw_fields(record), unquote)


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def is_blank(text: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs. CSV readers skip such lines."""
    return F.btrim(text, F.lit(" \t")) == ""


def place(major: Column, minor: Column) -> Column:
    """Build a (major, minor) position struct that sorts in file order."""
    return F.struct(
        major.cast("bigint").alias("major"), minor.cast("bigint").alias("minor")
    )


def whole_records(lines: DataFrame) -> DataFrame:
    """Assemble records (file, place, text) from lines (file, place, text) that were split on line feeds only.

    A line's ``place`` is its file split and its position in that split. Lines must be in read order. Each task groups
    its lines into blocks and splits the blocks into records, so only records that span a block boundary are shuffled.
    Blank records are dropped.
    """
    block_bytes, text = BLOCK_BYTES, F.col("text")
    binary_df = lines.select("file", "place", text.cast("binary"))
    packed_df = binary_df.mapInArrow(
        lambda batches: group_lines_into_blocks(batches, block_bytes),
        binary_df.schema.toNullable(),
    )
    quote_prefixed = F.concat(F.lit('"'), text)
    block_columns = {
        "block": F.monotonically_increasing_id(),
        "step": F.array(
            ends_inside_quotes(text), ends_inside_quotes(quote_prefixed)
        ).cast("array<int>"),
        "one_piece": quote_prefixed.rlike(rf"\A{_RECORD_PATTERN}\z"),
    }
    # Spark may split a file differently on each scan, so materialize the blocks once for all uses below.
    blocks_df = stored(
        packed_df.withColumn("text", text.cast("string")).withColumns(block_columns),
        dense=True,
    )

    segments = F.regexp_extract_all(
        F.when(F.col("starts_open"), quote_prefixed).otherwise(text),
        F.lit(_RECORD_PATTERN),
        0,
    )
    split_df = (
        blocks_df.join(stored(_resolve_block_boundaries(blocks_df)), "block")
        .withColumn("pieces", segments)
        .drop("text")
    )
    segments_df = split_df.withColumn("last", F.size("pieces") - 1).select(
        "*", F.posexplode_outer("pieces").alias("part", "text")
    )
    is_continuation = F.col("starts_open") & (F.col("part") == 0)
    spans_blocks = is_continuation | (
        F.col("ends_open") & (F.col("part") == F.col("last"))
    )
    fragments_df = segments_df.where(spans_blocks).select(
        "file",
        F.when(is_continuation, F.col("begun_in"))
        .otherwise(F.col("number"))
        .alias("begun_in"),
        F.struct(
            "number", F.substr(text, is_continuation.cast("int") + 1).alias("text")
        ).alias("fragment"),
    )
    merged_text = F.array_join(F.sort_array(F.collect_list("fragment"))["text"], "\n")
    multi_block_df = fragments_df.groupBy("file", "begun_in").agg(
        merged_text.alias("text")
    )
    single_block_df = segments_df.where(~spans_blocks).select(
        "file", place(F.col("number"), F.col("part")).alias("place"), "text"
    )
    records_df = single_block_df.union(
        multi_block_df.select(
            "file", place(F.col("begun_in"), F.lit(_LAST_IN_BLOCK)), "text"
        )
    )
    return records_df.where(~is_blank(text))


def _resolve_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Return each block's ``number`` in its file and whether it starts and ends inside quotes.

    For a block that starts inside quotes, ``begun_in`` is the number of the block where the open record began.
    """
    file_window = Window.partitionBy("file").orderBy("place")
    ends_open = F.col("states")[_OUTSIDE] == _INSIDE
    boundary_columns = {
        "number": F.row_number().over(file_window),
        "starts_open": F.lag(ends_open, 1, False).over(file_window),
        "ends_open": ends_open,
    }
    boundaries_df = _with_cumulative_states(
        blocks_df.drop("text"), file_window
    ).withColumns(boundary_columns)
    begins_record = ~(F.col("starts_open") & F.col("one_piece"))
    start_block = F.max(F.when(begins_record, F.col("number"))).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return boundaries_df.select(
        "block", *boundary_columns, start_block.alias("begun_in")
    )


def _with_cumulative_states(
    transitions_df: DataFrame, in_order: WindowSpec
) -> DataFrame:
    """Add ``states``, the parser state after all transitions up to and including this row, for each initial state.

    ``step`` maps each state to the next. A transition preserves the state, flips it or resets it to a fixed value, so
    the current state follows from the last reset and the parity of the flips since then.
    """
    from_outside, from_inside = (F.col("step")[state] for state in _STATES)
    flips_df = transitions_df.withColumn(
        "flips",
        F.count_if(from_outside > from_inside).over(_cumulative_window(in_order)),
    )
    reset_value = F.when(from_outside == from_inside, from_outside + F.col("flips"))
    last_reset_df = flips_df.withColumn(
        "settled",
        F.last(reset_value, ignorenulls=True).over(_cumulative_window(in_order)),
    )
    states = (
        (F.coalesce("settled", F.lit(initial_state)) + F.col("flips")) % 2
        for initial_state in _STATES
    )
    return last_reset_df.withColumn("states", F.array(*states).cast("array<int>"))


def _cumulative_window(in_order: WindowSpec) -> WindowSpec:
    return in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
