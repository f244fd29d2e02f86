"""Building blocks of the DuckDB SQL that tests compare queries with.

The DuckDB SQL restates each report's rules in another engine over the
same Parquet tables (registered as views ``tweets``, ``tweet_lines`` and
``result_cells``), written independently of the Spark operators: tags are
unnested by index and cut with a window, triplets come from a three-way
self-join.  DuckDB's ``lower`` differs from Java's root-locale rules for a
dotted capital I and a final capital sigma, so those two are spelled out.
"""

from __future__ import annotations

from postlens.functions.languages import LANGUAGE_NAMES


def java_lower(expr: str) -> str:
    """DuckDB expression lower-casing like Spark (dotted I, final sigma)."""
    return (f"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), "
            rf"'(\pL)Σ(\PL|$)', '\1ς\2', 'g'))")


DAY_OF = r"try_strptime(regexp_extract({f}, '^tweet_([0-9]{{2}}_[0-9]{{2}}_[0-9]{{4}})\.nljson$', 1), '%d_%m_%Y')::DATE"


def day_of(file_col: str) -> str:
    """DuckDB expression for the day a daily file name carries."""
    return DAY_OF.format(f=file_col)


def id_of(text: str) -> str:
    """DuckDB expression for a trimmed decimal 64-bit id."""
    return rf"TRY_CAST(regexp_extract({text}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"


LANGUAGES_VALUES = ("(VALUES " + ", ".join(f"('{c}', '{n}')" for c, n in LANGUAGE_NAMES.items())
                    + ") AS l(code, language)")


def base(where: str = "TRUE") -> str:
    """CTE ``base``: one row per tweets row with a row id and the post fields."""
    return f"""base AS (
  SELECT row_number() OVER () AS rid, {day_of('source_file')} AS day, source_file, line_no,
         {id_of('"user".id_str')} AS user_id, "user".screen_name AS screen_name, lang,
         place.country AS country, entities.hashtags AS h
  FROM tweets WHERE {where}
)"""


# CTE ``tags``: tag occurrences before the first tag without text, lower-cased.
TAGS = f"""occ AS (
  SELECT rid, day, screen_name, i, h[i].text AS raw
  FROM (SELECT rid, day, screen_name, h, unnest(range(1, len(h) + 1)) AS i FROM base WHERE h IS NOT NULL)
), cut AS (
  SELECT *, min(CASE WHEN raw IS NULL THEN i END) OVER (PARTITION BY rid) AS first_null FROM occ
), tags AS (
  SELECT rid, day, screen_name, i, {java_lower('raw')} AS hashtag
  FROM cut WHERE first_null IS NULL OR i < first_null
)"""

# CTE ``clean``: posts with a screen name and a non-null list with no tag
# lacking text, one row per lower-cased tag occurrence.
CLEAN = f"""clean_posts AS (
  SELECT * FROM base
  WHERE screen_name IS NOT NULL AND h IS NOT NULL
    AND len(list_filter(h, lambda x: x IS NULL OR x.text IS NULL)) = 0
), clean AS (
  SELECT rid, day, source_file, line_no, user_id, screen_name, i, {java_lower('h[i].text')} AS hashtag
  FROM (SELECT *, unnest(range(1, len(h) + 1)) AS i FROM clean_posts)
)"""

# CTE ``trip``: triplet occurrences by a three-way self-join on the row id.
TRIPLETS = f"""{CLEAN}, trip AS (
  SELECT array_to_string(list_sort([a.hashtag, b.hashtag, c.hashtag]), ',') AS triplet, a.screen_name
  FROM clean a JOIN clean b ON a.rid = b.rid AND a.i < b.i
               JOIN clean c ON b.rid = c.rid AND b.i < c.i
  WHERE a.hashtag <> b.hashtag AND b.hashtag <> c.hashtag AND a.hashtag <> c.hashtag
)"""

# CTE ``pair_counts`` and ``top``: the 1,000 most frequent triplets.
TOP_TRIPLETS = f"""{TRIPLETS}, pair_counts AS (
  SELECT triplet, screen_name, count(*) AS times FROM trip GROUP BY ALL
), trip_counts AS (
  SELECT triplet, sum(times)::BIGINT AS times FROM pair_counts GROUP BY ALL
), top AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY times DESC, triplet) AS rank, triplet, times FROM trip_counts
  ) WHERE rank <= 1000
), top_pairs AS (
  SELECT p.* FROM pair_counts p JOIN top USING (triplet)
), top_maps AS (
  SELECT top.rank, top.triplet, top.times,
         map(list(p.screen_name ORDER BY p.screen_name), list(p.times ORDER BY p.screen_name)) AS users
  FROM top JOIN top_pairs p USING (triplet) GROUP BY ALL
)"""

# CTE ``user_daily``: posts per (day, user_id) with the latest handle.
USER_DAILY = """authors AS (
  SELECT * FROM base WHERE user_id IS NOT NULL AND screen_name IS NOT NULL
), latest AS (
  SELECT day, user_id, screen_name,
         row_number() OVER (PARTITION BY day, user_id ORDER BY source_file DESC, line_no DESC) AS r
  FROM authors
), user_daily AS (
  SELECT a.day, a.user_id, '@' || l.screen_name AS handle, count(*) AS times
  FROM authors a JOIN latest l ON l.r = 1 AND l.user_id = a.user_id AND l.day IS NOT DISTINCT FROM a.day
  GROUP BY ALL
)"""

# CTE ``tag_daily``: distinct tags per (day, user_id) with the latest handle.
TAG_DAILY = f"""{CLEAN}, tagged AS (
  SELECT * FROM clean WHERE user_id IS NOT NULL
), tag_latest AS (
  SELECT day, user_id, screen_name,
         row_number() OVER (PARTITION BY day, user_id ORDER BY source_file DESC, line_no DESC) AS r
  FROM (SELECT DISTINCT rid, day, user_id, screen_name, source_file, line_no FROM tagged)
), tag_daily AS (
  SELECT t.day, t.user_id, '@' || l.screen_name AS handle, list_sort(list(DISTINCT t.hashtag)) AS hashtags
  FROM tagged t JOIN tag_latest l ON l.r = 1 AND l.user_id = t.user_id AND l.day IS NOT DISTINCT FROM t.day
  GROUP BY ALL
)"""


def latest_cells(table: str) -> str:
    """CTE ``cells``: latest value of each cell of one stored table."""
    return f"""cells AS (
  SELECT row_key, column_name, arg_max(value, version) AS value
  FROM result_cells WHERE table_name = '{table}' GROUP BY ALL
)"""


# CTE ``lang_posts`` and ``country_posts``.
LANG_POSTS = f"""lang_posts AS (
  SELECT b.day, l.language FROM base b JOIN {LANGUAGES_VALUES} ON b.lang = l.code
)"""

COUNTRY_POSTS = f"""country_posts AS (
  SELECT day, {java_lower('country')} AS country FROM base WHERE country IS NOT NULL
)"""


def json_object_end(text: str) -> str:
    """DuckDB expression: the length of the shortest prefix of ``text`` that is
    one complete JSON object (so text after the closing brace is allowed),
    or 0.  DuckDB's parser accepts trailing commas, which JSON forbids, so a
    comma before a closing bracket or brace disqualifies the line."""
    return (f"coalesce(list_min(list_filter(range(1, length({text}) + 1), lambda i: substr({text}, i, 1) = '}}' "
            f"AND CASE WHEN json_valid(substr({text}, 1, i)) THEN json_type(substr({text}, 1, i)) = 'OBJECT' "
            f"ELSE false END)), 0)")


OBJECT_LINES = f"""objects AS (
  SELECT source_file, line_no, value, {json_object_end('value')} AS object_end
  FROM tweet_lines
), object_lines AS (
  SELECT source_file, line_no, value, substr(value, 1, object_end) AS js FROM objects
  WHERE object_end > 0 AND NOT regexp_matches(value, ',\\s*[\\]}}]')
)"""
