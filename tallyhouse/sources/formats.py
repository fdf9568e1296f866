"""File formats with read and write options for lossless round trips."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source name with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# By default, Spark's text formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Quotes are escaped by doubling (RFC 4180), which preserves backslashes. An explicit line
# separator stops the reader from normalizing carriage returns inside values.
_CSV_DIALECT = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
ORC = FileFormat("orc")
JSON = FileFormat(
    "json", _TIMESTAMP_OPTIONS, {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}
)

# Null is written as an empty field and the empty string as "". The reader distinguishes them only
# if nullValue is non-empty, so it is set to a random sentinel that appears in no file. Multiline
# values make files unsplittable, so the number of records per file is capped.
CSV = FileFormat(
    "csv",
    {**_CSV_DIALECT, "maxRecordsPerFile": "2000000"},
    {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid4().hex, "mode": "FAILFAST"},
)

EXPORT_FORMATS = (PARQUET, ORC, CSV, JSON)
