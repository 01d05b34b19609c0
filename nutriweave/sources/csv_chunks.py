"""Split CSV files into chunks on record boundaries, so that one file can be parsed in parallel.

Spark's CSV reader reads a file with quoted line breaks in a single task, silently repairs malformed
quoting and provides no record numbers. That rules it out for a load that must account for every
record, so the format is validated here with regular expressions, in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nutriweave.functions.text import count_occurrences
from nutriweave.runtime import materialize
from nutriweave.sources.landing import FILE_COLUMNS, LandingZone, concat_in_order

CHUNK_RECORDS = 2_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BOM_BYTES = len(BYTE_ORDER_MARK.encode())
_BLOCK_KEY = [*FILE_COLUMNS, "block"]

# RFC 4180. All quantifiers are possessive, so matching takes linear time and constant stack space.
_FIELD = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_BLANK_LINES = r"(?:\r?\n)*+"
_TERMINATED_RECORD = rf"(?:(?!\z){_FIELD}(?:,{_FIELD})*+(?:(?:\r?\n)++|\z))"
# Matches one record of well-formed CSV, excluding its line ending. Empty lines do not match.
RECORD_PATTERN = r'(?![\r\n]|\z)[^"\r\n]*+(?:"[^"]*+"[^"\r\n]*+)*+'
# For text that starts inside a quoted field, matches up to the end of that record or of the text.
_REST_OF_RECORD = r'\A[^"]*+"?+(?:[^"\n]++|"[^"]*+"?+)*+\n?+'


def read_csv_chunks(landing: LandingZone, file_pattern: str) -> DataFrame:
    """Return one row per chunk, at least one per file, with `text` ending on a record boundary.

    `header` is the file's first record, and `first_position` is the index of the chunk's first
    record (the header is 0). A file with invalid UTF-8 or malformed CSV is not `readable`, and may
    be split at any line ending. Together, the chunks cover the whole file except the byte-order
    mark. A zero-byte file has a null `text`.
    """
    chunks = _chunk_whole_files(landing.whole_files(file_pattern))
    blocks = landing.line_blocks(file_pattern)
    if blocks is None:
        return chunks
    return chunks.unionByName(
        _merge_split_records(_with_positions(_with_quote_state(blocks)))
    )


def _chunk_whole_files(files: DataFrame) -> DataFrame:
    raw_text = files.file_bytes.cast("string")
    without_bom = F.substr("file_bytes", F.lit(_BOM_BYTES + 1)).cast("string")
    content = F.when(raw_text.startswith(BYTE_ORDER_MARK), without_bom).otherwise(
        raw_text
    )
    # Each match starts where the previous one ended, so chunking stops at the first parse error.
    chunk_pattern = F.lit(
        rf"\G(?!\z){_BLANK_LINES}{_TERMINATED_RECORD}{{0,{CHUNK_RECORDS}}}+"
    )
    is_fully_parsed = "octet_length(array_join(chunks, '')) = octet_length(content)"
    chunks_sql = """CASE WHEN readable AND content <> '' THEN chunks
                     WHEN octet_length(file_bytes) > 0 THEN array(content) END"""
    return (
        files.withColumn("content", content)
        .withColumn("chunks", F.regexp_extract_all("content", chunk_pattern, 0))
        .withColumn("readable", F.expr(f"is_valid_utf8(content) AND {is_fully_parsed}"))
        .withColumn(
            "header", F.regexp_substr(F.get("chunks", 0), F.lit(RECORD_PATTERN))
        )
        .selectExpr("*", f"posexplode_outer({chunks_sql}) AS (number, text)")
        .withColumn("first_position", F.expr(f"number * {CHUNK_RECORDS}L"))
        .select(*FILE_COLUMNS, "readable", "header", "first_position", "text")
        .hint("rebalance", "file_id", "first_position")
    )


def _with_quote_state(blocks: DataFrame) -> DataFrame:
    """Mark the blocks of lines that start or end inside a quoted field.

    That is so exactly where an odd number of quotes has gone before. Here and below, the windows
    over a file see a few numbers per block and none of its text.
    """
    counts = {"size": F.octet_length("text"), "quotes": count_occurrences("text", '"')}
    blocks = materialize(blocks.withColumns(counts))
    # Unlike the source file, the blocks never include a byte-order mark and always end in LF.
    size_diff = F.sum("size").over(_file_window()) - F.col("file_size")
    quote_states = blocks.select(
        *_BLOCK_KEY,
        (_sum_preceding_blocks("quotes") % 2 == 1).alias("starts_inside"),
        ((_sum_preceding_blocks("quotes") + F.col("quotes")) % 2 == 1).alias(
            "ends_inside"
        ),
        (F.col("block") == F.max("block").over(_file_window())).alias("is_last"),
        size_diff.isin(1, 1 - _BOM_BYTES).alias("lacks_final_lf"),
    )
    source_text = "if(is_last AND lacks_final_lf, string(substr(binary(text), 1, size - 1)), text)"
    return blocks.join(materialize(quote_states), _BLOCK_KEY).withColumn(
        "text", F.expr(source_text)
    )


def _with_positions(blocks: DataFrame) -> DataFrame:
    """Validate each block and count its records, then derive file validity and record offsets."""
    # Once quotes are balanced at its boundaries, each block of a valid file is itself valid CSV.
    # Replacing each consecutive record with a comma then leaves only commas.
    balanced_text = F.expr(
        """concat(if(starts_inside, '"', ''), text, if(ends_inside, '"', ''))"""
    )
    record_markers = F.regexp_replace(
        balanced_text, rf"\G{_BLANK_LINES}{_TERMINATED_RECORD}", ","
    )
    is_valid = F.col("tally").rlike(rf"\A,*+{_BLANK_LINES}\z") & F.is_valid_utf8("text")
    chunk_start = F.when(F.col("begun") > 0, F.col("first_position"))
    positions = (
        blocks.withColumn("tally", record_markers)
        .select(
            *_BLOCK_KEY,
            (is_valid & ~F.expr("is_last AND ends_inside")).alias("sound"),
            (
                count_occurrences("tally", ",") - F.col("starts_inside").cast("int")
            ).alias("begun"),
            F.regexp_substr(balanced_text, F.lit(RECORD_PATTERN)).alias("header"),
        )
        .withColumn("readable", F.bool_and("sound").over(_file_window()))
        .withColumn("first_position", _sum_preceding_blocks("begun"))
        .withColumn(
            "earlier_chunk", F.max(chunk_start).over(_preceding_blocks_window())
        )
        .withColumn("header", F.min_by("header", chunk_start).over(_file_window()))
    )
    return blocks.join(materialize(positions), _BLOCK_KEY)


def _merge_split_records(blocks: DataFrame) -> DataFrame:
    """Reassemble each record that spans multiple blocks in the chunk where it starts."""
    rest_of_record = F.regexp_extract("text", _REST_OF_RECORD, 0)
    continuation = F.when(F.expr("starts_inside AND readable"), rest_of_record)
    fragments_sql = """inline(if(head IS NULL,
        array((first_position AS chunk, text AS piece)),
        array((earlier_chunk AS chunk, head AS piece),
              (first_position AS chunk, substr(text, length(head) + 1) AS piece))))"""
    # Group unreadable files by block, or an unbalanced quote would merge their blocks into one.
    group_key_sql = "if(readable, NULL, block) AS apart"
    return (
        blocks.withColumn("head", continuation)
        .selectExpr(*_BLOCK_KEY, "readable", "header", group_key_sql, fragments_sql)
        .filter("piece <> ''")
        .withColumnRenamed("chunk", "first_position")
        .groupBy(*FILE_COLUMNS, "readable", "header", "first_position", "apart")
        .agg(concat_in_order("piece", "block").alias("text"))
        .drop("apart")
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy(*FILE_COLUMNS)


def _preceding_blocks_window() -> WindowSpec:
    return _file_window().orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding_blocks(count_col: str) -> Column:
    return F.coalesce(F.sum(count_col).over(_preceding_blocks_window()), F.lit(0))
