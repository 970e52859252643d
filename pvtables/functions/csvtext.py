"""Splitting delivered CSV lines into fields with Spark's regular expressions.

Fields are comma separated; a field may be enclosed in double quotes, and a
doubled quote inside such a field stands for one quote.  The split keeps the
raw field text so that broken lines can be told apart from good ones:

* a field that starts with a quote which is never closed marks the line as
  having an ``unclosed_quote``;
* otherwise the number of fields is compared with the file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its comma: either a quoted field that ends at the next comma or
# at the end of the line, or any run of characters other than a comma.  Runs are
# possessive, so that a long field needs no stack.
FIELD_PATTERN = r',(\s*"(?:[^"]++|"")*+"\s*(?=,|$)|[^,]*)'
CLOSED_QUOTED = r'^\s*"(?:[^"]++|"")*+"\s*$'

# Field text read as missing after trimming.
MISSING_TEXT = "NA"


def split_fields(line: Column | str) -> Column:
    """Raw fields of a line, quotes still in place."""
    line = F.col(line) if isinstance(line, str) else line
    # With a comma in front, the first field is found like any other, empty or not.
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def has_unclosed_quote(fields: Column) -> Column:
    """True when some field opens a quote that the line never closes."""
    return F.exists(
        fields, lambda f: F.ltrim(f).startswith('"') & ~f.rlike(CLOSED_QUOTED)
    )


def field_value(raw: Column) -> Column:
    """Field text: quotes removed, surrounding spaces trimmed, '' and NA null."""
    stripped = F.trim(raw)
    unquoted = F.when(
        stripped.rlike(CLOSED_QUOTED),
        F.regexp_replace(F.regexp_replace(stripped, r'^"|"$', ""), '""', '"'),
    ).otherwise(stripped)
    value = F.trim(unquoted)
    return F.when((value == "") | (value == MISSING_TEXT), F.lit(None).cast("string")).otherwise(value)


def header_names(fields: Column) -> Column:
    """Header field names: quotes removed and spaces trimmed, never null."""
    return F.transform(
        fields,
        lambda f: F.trim(
            F.when(
                F.trim(f).rlike(CLOSED_QUOTED),
                F.regexp_replace(F.regexp_replace(F.trim(f), r'^"|"$', ""), '""', '"'),
            ).otherwise(F.trim(f))
        ),
    )
