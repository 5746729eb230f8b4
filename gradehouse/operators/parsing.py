"""Parse page text into headers and course rows. Every step runs per document, with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    posexplode_outer,
    size,
    struct,
    when,
)

from gradehouse.functions import grammar
from gradehouse.functions.records import any_of, exceeds_max_length
from gradehouse.functions.text import assemble_document, collapse_whitespace
from gradehouse.operators.admission import ACCEPTED, NO_COURSES, OVERSIZED
from gradehouse.schema import FILE_KEY, STUDENTS
from gradehouse.sources.pages import PageDecoder, extract_pages, page_count

UNREADABLE = "unreadable"
NO_TEXT = "no_text"
BAD_HEADER = "bad_header"

# The largest GPA and credit total that the student dimension's column types can hold.
_MAX_GPA = 9.99
_MAX_CREDITS = 2**31 - 1


def parse_files(files: DataFrame, decoder: PageDecoder | None = None) -> DataFrame:
    """Decode, clean and parse files.

    The output matches :func:`parse_documents`, with ``page_count`` in place of ``text``. A file
    that can't be decoded has the outcome ``unreadable`` and the cause in ``error``.
    """
    pages = col("pages")
    texts = extract_pages(files, decoder).select(
        *FILE_KEY,
        "error",
        page_count(pages).alias("page_count"),
        assemble_document(pages).alias("text"),
    )
    outcome = when(col("error").isNotNull(), UNREADABLE).otherwise(col("outcome"))
    return parse_documents(texts).withColumn("outcome", outcome).drop("text")


def parse_documents(texts: DataFrame) -> DataFrame:
    """Parse each document's ``text`` and add its ``outcome``, header fields and course entries.

    The header fields are null without a valid header. :func:`course_rows` explodes the entries.
    """
    text = col("text")
    is_oversized = any_of(
        [
            exceeds_max_length(STUDENTS),
            *(col(name) > _MAX_GPA for name in grammar.GPA_FIELDS),
            *(
                isnull(name) | (col(name) > _MAX_CREDITS)
                for name in grammar.CREDIT_FIELDS
            ),
        ]
    )
    outcome = (
        when(text.isNull() | (text == ""), NO_TEXT)
        .when(isnull("nrp"), BAD_HEADER)
        .when(size("entries") == 0, NO_COURSES)
        .when(is_oversized, OVERSIZED)
        .otherwise(ACCEPTED)
    )
    parsed = _with_entries(_with_header(texts)).select("*", "header.*")
    return parsed.withColumn("outcome", outcome).drop("header")


def extract_students(texts: DataFrame) -> DataFrame:
    """Extract the ten header fields from each document that has a valid header."""
    return _with_header(texts).select(*FILE_KEY, _inline_if_not_null(col("header")))


def extract_courses(texts: DataFrame) -> DataFrame:
    """Extract all course rows from each document, whether or not its header is valid."""
    return course_rows(_with_entries(texts))


def course_rows(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed documents into one row per course entry, keeping ``extra_columns``."""
    passthrough_columns = [*FILE_KEY, *extra_columns]
    # posexplode_outer avoids the empty-array check, which would scan the text again.
    entries = documents.select(
        *passthrough_columns,
        "foundation_entries",
        posexplode_outer("entries").alias("index", "entry"),
    ).filter(col("entry").isNotNull())

    parts = col("parts")
    row_seq = col("index") + 1
    return entries.withColumn("parts", grammar.split_entry(col("entry"))).select(
        *passthrough_columns,
        row_seq.alias("row_seq"),
        parts[0].alias("kode_mk"),
        collapse_whitespace(parts[4]).alias("nama_mk"),
        parts[1].cast("int").alias("sks_mk"),
        *grammar.decode_term(parts[2]),
        parts[3].alias("huruf_nilai"),
        grammar.tag_phase(row_seq, col("foundation_entries")).alias("tahap_mk"),
    )


def find_documents_with_missing_rows(documents: DataFrame) -> DataFrame:
    """Return the documents that contain more course codes than parsed rows.

    A line missing its history token or grade consumes the next line as part of its course name.
    """
    counts = documents.select(
        *FILE_KEY, "codes_seen", size("entries").alias("rows_parsed")
    )
    rows_lost = col("codes_seen") - col("rows_parsed")
    warning = when(
        rows_lost > 0, struct("codes_seen", "rows_parsed", rows_lost.alias("rows_lost"))
    )
    return counts.select(*FILE_KEY, _inline_if_not_null(warning))


def _inline_if_not_null(struct_col: Column) -> Column:
    """Expand a struct into columns, dropping the row if the struct is null.

    A filter would be pushed down and evaluate the regexes twice; a generator is not pushed down.
    """
    return inline(array_compact(array(struct_col)))


def _with_header(texts: DataFrame) -> DataFrame:
    with_raw_header = texts.withColumn(
        "header", grammar.extract_raw_header(col("text"))
    )
    return with_raw_header.withColumn("header", grammar.cast_header(col("header")))


def _with_entries(texts: DataFrame) -> DataFrame:
    text = col("text")
    return texts.withColumn(
        "entries", grammar.extract_course_entries(text)
    ).withColumns(
        {
            "foundation_entries": grammar.count_foundation_entries(
                text, col("entries")
            ),
            "codes_seen": grammar.count_course_codes(text),
        }
    )
