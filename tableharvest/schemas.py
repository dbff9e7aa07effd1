"""Declared schemas of the input tables and of the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """Flat ``name type, ...`` to a StructType, without needing a session."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


CRAWL_RESPONSES = _schema(
    "response_id bigint, run_id int, url string, attempt int, status_code int, body binary, "
    "error string, fetched_at timestamp, recorded_at timestamp, elapsed_s double"
)

WORKBOOK_RESPONSES = _schema(
    "response_id bigint, request_id bigint, run_id int, url string, attempt int, status_code int, "
    "content binary, content_type string, error string, fetched_at timestamp, "
    "recorded_at timestamp, elapsed_s double"
)

# What a fetch of a URL queue stores, one row per attempt.
FETCH_LOG = _schema(
    "kind string, url string, attempt int, host string, status_code int, body binary, error string, "
    "elapsed_s double, fetched_at timestamp"
)

# A published figure: one cell of a table on a crawled page.
FIGURES = _schema(
    "url string, year string, table_number string, table_pos int, row_pos int, col_pos int, "
    "cell_text string, value double"
)

# A workbook that a refresh stored, with its registry entry.
ARCHIVE = _schema(
    "file_path string, content binary, file_size bigint, modification_date timestamp, md5 string, "
    "response_id bigint, action string, old_md5 string, entry_seq bigint"
)

FETCH_QUEUE = _schema("queue_id bigint, url string, kind string")
TRANSPORT_REPLIES = _schema(
    "url string, attempt int, status_code int, body binary, error string, elapsed_s double"
)

# A download log as written by a run; older logs lack the metadata columns.
LOG_BASE_COLUMNS = (
    "year string, table_number string, excel_url string, file_path string, table_title string, "
    "download_source_url string, download_timestamp timestamp, processing_status string, "
    "error_message string, row_index bigint, attempt_count int, download_duration double"
)
LOG_METADATA_COLUMNS = (
    "checksum string, file_size bigint, creation_date timestamp, modification_date timestamp, "
    "doc_created string, doc_modified string, author string, last_modified_by string, "
    "number_of_sheets int"
)
DOWNLOAD_LOG = _schema(LOG_BASE_COLUMNS + ", " + LOG_METADATA_COLUMNS)

RUN_LOGS = _schema(
    "log_file string, row_index bigint, year string, table_number string, excel_url string, "
    "file_path string, table_title string, download_source_url string, "
    "download_timestamp timestamp, processing_status string, error_message string, "
    "attempt_count int, download_duration double, checksum string, file_size bigint, "
    "creation_date timestamp, modification_date timestamp, doc_created string, "
    "doc_modified string, author string, last_modified_by string, number_of_sheets int"
)

STORED_FILES = _schema(
    "file_path string, content binary, file_size bigint, modification_date timestamp"
)

HASH_REGISTRY = _schema(
    "entry_seq bigint, file_path string, hash string, download_date string, entry_time string"
)

REPO_TEXTS = _schema("path string, text string")

REGISTRY = _schema(
    "entry_seq bigint, file_path string, hash string, download_date date, entry_ts timestamp"
)

CATALOG = _schema(
    "year string, chapter string, table_number string, table_title string, url string, "
    "menu_url string, menu_seq int, link_pos int"
)

LINKS = _schema(
    "year string, chapter string, table_number string, table_title string, page_url string, "
    "excel_url string, error string, excel_url_source string, menu_seq int, link_pos int, "
    "menu_url string"
)

ANCHOR = T.StructType([
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("link_text", T.StringType()),
])

PARSED_PAGE = T.StructType([
    T.StructField("page_title", T.StringType()),
    T.StructField("anchors", T.ArrayType(ANCHOR)),
    T.StructField("number_cell", T.StringType()),
    T.StructField("description_cell", T.StringType()),
    T.StructField("parse_error", T.StringType()),
])

WORKBOOK_METADATA = T.StructType([
    T.StructField("creator", T.StringType()),
    T.StructField("last_modified_by", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("modified", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("number_of_sheets", T.IntegerType()),
])

WORKBOOK_HEADERS = T.StructType([
    *_schema("header_id bigint, response_id bigint, url string, status_code int, seen_at timestamp"),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

# The archive of workbook versions: each version's entries by run, and each distinct content once.
WORKBOOK_VERSIONS = _schema(
    "url string, version int, valid_from timestamp, valid_to timestamp, md5 string, size bigint, response_id bigint, "
    "successes bigint, withdrawn boolean, run bigint")
WORKBOOK_CONTENTS = _schema("md5 string, content binary")

TABLES = {
    "workbook_headers": WORKBOOK_HEADERS,
    "crawl_responses": CRAWL_RESPONSES,
    "page_recrawls": CRAWL_RESPONSES,
    "workbook_responses": WORKBOOK_RESPONSES,
    "run_logs": RUN_LOGS,
    "stored_files": STORED_FILES,
    "hash_registry": HASH_REGISTRY,
    "repo_texts": REPO_TEXTS,
    "fetch_queue": FETCH_QUEUE,
    "transport_replies": TRANSPORT_REPLIES,
}
