"""DuckDB reference queries for the ``ingest`` jobs."""

from corate.plans import shared_sql as sql

INGEST_SONG_RATINGS = (
    f"SELECT line_no, user_id, item_id, rating FROM ({sql.SONG_LINES})"
)

INGEST_MOVIE_RATINGS = sql.MOVIE_LINES

INGEST_CATALOG = sql.CATALOG

INGEST_PERSONAL_RATINGS = (
    f"SELECT line_no, user_id, item_id, rating FROM ({sql.PERSONAL_LINES})"
)

MALFORMED_LINE_REPORT = f"""
SELECT * FROM (
    SELECT 'song_rating_lines' AS source, line_no, reason FROM ({sql.PARSED_SONG_LINES})
    UNION ALL SELECT 'movie_rating_lines', line_no, reason FROM ({sql.parse_movie_ratings("movie_rating_lines")})
    UNION ALL SELECT 'personal_lines', line_no, reason FROM ({sql.parse_movie_ratings("personal_lines")})
    UNION ALL SELECT 'movie_lines', line_no, reason FROM ({sql.PARSED_CATALOG_LINES})
) WHERE reason IS NOT NULL"""
