"""Reference SQL fragments shared by the per-query reference statements.

Each plan module states, next to its job, a SQL statement that computes the
same result over views named after the input tables (``anime``,
``user_ratings``, ``anime_tags``, ``genre_names``, ``anime_lines``,
``rating_lines``, ``tag_lines``, ``embeddings``). They are written in the
DuckDB dialect and serve as independent checks of the DataFrame jobs.
"""

# Strip characters U+0000 to U+0020 from both ends of a text.
TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def trimmed(x: str) -> str:
    return TRIM.format(x=x)


# Each title's packed tag string: distinct trimmed tags, code-point order, '|'.
ROLLED_TAGS = f"""rolled AS (
  SELECT anime_id, string_agg(DISTINCT t, '|' ORDER BY t) AS genre
  FROM (SELECT anime_id, {trimmed('tag')} AS t FROM anime_tags)
  GROUP BY anime_id
)"""

# Distinct catalog titles with their tag string, the text 'null' when untagged.
PACKED_TITLES = f"""{ROLLED_TAGS},
packed AS (
  SELECT t.anime_id, coalesce(r.genre, 'null') AS genre
  FROM (SELECT DISTINCT anime_id FROM anime) t LEFT JOIN rolled r USING (anime_id)
)"""


def year_month_utc(x: str) -> str:
    return f"CAST(year(make_timestamp({x} * 1000000)) * 100 + month(make_timestamp({x} * 1000000)) AS INTEGER)"


def year_month_zone(x: str, tz: str) -> str:
    local = f"timezone('{tz}', to_timestamp({x}))"
    return f"CAST(year({local}) * 100 + month({local}) AS INTEGER)"


def genre_lists(scored: str, k: int = 10, match: str = "contains(lower(p.genre), lower(g.genre))") -> str:
    """Top-k lists per genre over CTE ``packed(anime_id, genre)`` and ``scored``."""
    return f"""ranked AS (
  SELECT g.genre, p.anime_id, s.score,
         row_number() OVER (PARTITION BY g.genre ORDER BY s.score DESC, p.anime_id) AS rk
  FROM packed p JOIN {scored} s USING (anime_id) JOIN genre_names g ON {match}
)
SELECT genre, list({{'anime_id': anime_id, 'score': score}} ORDER BY rk) AS recs
FROM ranked WHERE rk <= {k} GROUP BY genre"""


def classified_lines(table: str, kinds: list[tuple[str, str]]) -> str:
    """CTE body classifying the lines of ``table``; ``kinds`` are (name, integer|decimal|text)."""
    fields = "string_split(regexp_replace(line, ',+$', ''), ',')"
    checks = []
    cols = []
    for i, (name, kind) in enumerate(kinds, start=1):
        f = trimmed(f"f[{i}]")
        if kind == "integer":
            checks.append(f"(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)")
            cols.append(f"TRY_CAST({f} AS BIGINT) AS {name}")
        elif kind == "decimal":
            checks.append(f"(regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND TRY_CAST({f} AS DOUBLE) IS NOT NULL)")
            cols.append(f"TRY_CAST({f} AS DOUBLE) AS {name}")
        else:
            cols.append(f"{f} AS {name}")
    ok = " AND ".join(checks) if checks else "TRUE"
    reason = (
        "CASE WHEN NOT regexp_matches(line, '[^\\x00-\\x20]') THEN 'blank' "
        f"WHEN len(f) < {len(kinds)} THEN 'too_few_fields' "
        f"WHEN NOT ({ok}) THEN 'bad_number' END"
    )
    return f"""SELECT file, line_no, line, {reason} AS reason, {', '.join(cols)}
  FROM (SELECT file, line_no, line, {fields} AS f FROM {table})"""


ANIME_LINE_KINDS = [
    ("anime_id", "integer"),
    ("name", "text"),
    ("anime_type", "text"),
    ("episodes", "text"),
    ("rating", "text"),
    ("members", "text"),
]
RATING_LINE_KINDS = [("user_id", "integer"), ("anime_id", "integer"), ("rating", "decimal"), ("timestmp", "integer")]
TAG_LINE_KINDS = [("anime_id", "integer"), ("tag", "text")]
