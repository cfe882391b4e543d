"""Parse CSV text stored in a column whose layout varies from row to row.

``from_csv`` requires one schema for all rows, so it can't resolve columns from each document's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions import ColumnOrName, as_column

_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = _OPEN_QUOTED_FIELD + '"'


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF and drop blank lines."""
    return F.filter(F.split(text, r"\r?\n"), lambda line: line.rlike(r"\S"))


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into comma-separated fields. Fields may be double-quoted, with inner quotes escaped by doubling."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*),")
    )
    return F.transform(fields, _unquote)


def ends_in_quoted_field(line: ColumnOrName, separator: str = ",") -> Column:
    """Return whether a line is the valid start of a multiline record, ending inside an unclosed quoted field."""
    return as_column(line).rlike(
        rf"\A(?:{_field_pattern(separator)}{_escape_regex_char(separator)})*+{_OPEN_QUOTED_FIELD}\z"
    )


def is_complete_record(line: ColumnOrName, separator: str = ",") -> Column:
    """Return whether a line is a well-formed record or empty, ignoring a trailing CR. Whitespace-only lines fail."""
    record_pattern = rf"{_field_pattern(separator)}(?:{_escape_regex_char(separator)}{_field_pattern(separator)})*+"
    return as_column(line).rlike(
        rf"\A(?:(?=[\x00-\x20]*+[^\x00-\x20]){record_pattern})?\r?\z"
    )


def _field_pattern(separator: str) -> str:
    """Build a regex for a quoted or unquoted field. An unquoted field may contain quotes after its first character."""
    return rf'(?:{_QUOTED_FIELD}|(?!")[^{_escape_regex_char(separator)}\r]*+)'


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.rlike(rf"\A{_QUOTED_FIELD}\z"), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
