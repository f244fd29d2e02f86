"""Removing one account from the archive and from stored results."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import user_id_from_text
from postlens.sources.archive import POST_FIELDS, is_json_object

SURROGATES = re.compile("[\ud800-\udfff]")


def account_names(posts: Iterable[DataFrame], user_id: int) -> list[str]:
    """All screen names that the posts of an account carry: as many as it had, so they fit in a query."""
    named = reduce(DataFrame.unionByName, (
        p.where((F.col("user_id") == user_id) & F.col("screen_name").isNotNull()).select("screen_name") for p in posts))
    return sorted(row[0] for row in named.distinct().collect())


def posts_without(tweets: DataFrame, user_id: int) -> DataFrame:
    """The decoded archive without the posts of an account; all columns stay."""
    return tweets.where(~user_id_from_text(F.col("user.id_str")).eqNullSafe(F.lit(user_id)))


def lines_without(lines: DataFrame, user_id: int, names: list[str]) -> DataFrame:
    """Raw lines without the posts of an account, nor broken lines in which its number or a name stands."""
    author = user_id_from_text(F.from_json("value", POST_FIELDS).getField("user").getField("id_str"))
    broken = ~F.coalesce(is_json_object(F.col("value")), F.lit(False))
    gone = F.when(broken, _contains_any("value", [str(user_id), *names])).otherwise(author.eqNullSafe(F.lit(user_id)))
    return lines.where(~F.coalesce(gone, F.lit(False)))


def cells_without(cells: DataFrame, names: list[str]) -> DataFrame:
    """Stored cells, all versions, without what is kept under ``names`` or lists them; exact repeats once.

    Rows of a handle or an influencer with one of the names go.  Names leave the
    author lists of hashtags and the author counts of triplets.  Where such a
    value can't be read but contains a name, its row goes.  All other values keep
    their exact text.
    """
    table, column, key = F.col("table_name"), F.col("column_name"), F.col("row_key")
    own = ((table.isin("user_counts", "user_hashtags") & key.isin([f"@{name}" for name in names]))
           | ((table == "influencers") & key.isin(names)))
    lists = (column == "hashtags:users") | ((table == "triplets") & (column == "users:infos"))
    # A name may be written with escapes, so values holding any are read too.
    suspect = F.coalesce(lists & (_contains_any("value", names) | F.col("value").contains("\\")), F.lit(False))

    @F.pandas_udf("string")
    def edited(values: pd.Series) -> pd.Series:
        return values.map(lambda text: None if text is None else without_names(text, names))

    return (cells.where(~F.coalesce(own, F.lit(False))).distinct()
            .withColumn("_suspect", suspect)
            .withColumn("_edited", edited(F.when(F.col("_suspect"), F.col("value"))))
            .where("not _suspect or _edited is not null")
            .withColumn("value", F.when(F.col("_suspect"), F.col("_edited")).otherwise(F.col("value")))
            .select(cells.columns).distinct())


def without_names(text: str, names: list[str]) -> str | None:
    """A JSON list of names, or an object with counts by name in ``users``, without ``names``.

    Text that needs no change comes back as it is, None if it can't be read but
    contains a name.
    """
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        value = None
    if isinstance(value, list):
        kept = [item for item in value if item not in names]
        changed = len(kept) < len(value)
    elif isinstance(value, dict) and isinstance(value.get("users"), dict):
        users = {name: n for name, n in value["users"].items() if name not in names}
        kept, changed = {**value, "users": users}, len(users) < len(value["users"])
    else:
        return None if any(name in text for name in names if name) else text
    if not changed:
        return text
    written = json.dumps(kept, ensure_ascii=False, separators=(",", ":"))
    return SURROGATES.sub(lambda half: f"\\u{ord(half[0]):04x}", written)


def _contains_any(column: str, texts: list[str]) -> Column:
    return reduce(Column.__or__, (F.col(column).contains(text) for text in texts if text), F.lit(False))
