"""File formats for stored tables, with the options shared by readers and writers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

PARQUET = FileFormat("parquet")
TEXT_LINES = FileFormat("text")

# One object per line with explicit nulls, so the data round-trips losslessly.
JSON_LINES = FileFormat(
    "json", {**_JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
)

# One object per line with null fields omitted, as document stores expect.
JSON_DOCUMENTS = FileFormat(
    "json", {**_JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"}
)

# RFC 4180 with a header: quotes are escaped by doubling, and quoted cells may span lines.
STANDARD_CSV = FileFormat("csv", {"header": "true", "escape": '"', "multiLine": "true"})

# Bulk loader format: UTF-8, header, all cells quoted, backslash escapes. One record per line keeps files splittable.
BULK_CSV = FileFormat(
    "csv",
    {
        "encoding": "UTF-8",
        "header": "true",
        "quoteAll": "true",
        "escape": "\\",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
