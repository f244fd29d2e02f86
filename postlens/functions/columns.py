"""Column expressions for the post fields.

Each function returns a ``Column`` made of Spark built-ins only, so it is
evaluated in the JVM inside the scan's stage and needs no Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily archive files are named tweet_DD_MM_YYYY.nljson.
DAY_FILE_PATTERN = r"^tweet_([0-9]{2}_[0-9]{2}_[0-9]{4})\.nljson$"
DAY_FILE_FORMAT = "dd_MM_yyyy"


def day_from_file(file_name: Column | str) -> Column:
    """Date carried by a daily file name, null when the name has another form
    or names a date that does not exist (such as 31_02_2020)."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(col, DAY_FILE_PATTERN, 1)
    return F.try_to_date(text, DAY_FILE_FORMAT)


def day_file_name(day: dt.date) -> str:
    """File name of the archive for one day."""
    return f"tweet_{day:%d_%m_%Y}.nljson"


def user_id_from_text(text: Column | str) -> Column:
    """A decimal 64-bit integer read from text with surrounding white space
    removed; null for anything else (empty, 'n/a', '12L', overflow)."""
    col = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return digits.try_cast("bigint")


def first_null_cut(tags: Column) -> Column:
    """The tags before the first null element; the whole list when it has no
    null element; null when the list is null."""
    cut = F.array_position(F.transform(tags, lambda t: t.isNull()), True)
    return F.when(cut == 0, tags).otherwise(F.slice(tags, F.lit(1), cut - 1))


def is_clean_tag_list(tags: Column) -> Column:
    """True when the list is non-null and holds no null element."""
    return tags.isNotNull() & ~F.exists(tags, lambda t: t.isNull())


def lower_all(tags: Column) -> Column:
    """Every tag lower-cased (Spark's root-locale Unicode rules)."""
    return F.transform(tags, lambda t: F.lower(t))


def trimmed_count(text: Column | str) -> Column:
    """A stored count cell read back: the trimmed text as a decimal integer,
    else null (' 6' gives 6, '6x' and '' give null)."""
    return user_id_from_text(text)
