"""SQL statements of what the archive and news queries return, for checking them with DuckDB.

Views ``observations``, ``locations`` and ``archive_pages`` hold the raw
tables.  An article's text is the element of ``response.docs`` rendered as
JSON (escapes decoded); publication times are parsed by the accepted form
and shifted to UTC.  Default parameters throughout.
"""

from newsmetrics.operators.metrics_sql import DAILY_SUMS_CTE, WATCHED

# True when a response body is a JSON object with an array at response.docs.
GOOD_BODY = ("(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
             "AND json_type(body, '$.response.docs') = 'ARRAY' ELSE false END)")

TOPICS = "(contains(lower(doc), 'tourism') OR contains(lower(doc), 'travel'))"


def _utc(s: str) -> str:
    """SQL expression: ISO text with offset → UTC timestamp, NULL when not accepted."""
    return f"""(CASE WHEN regexp_full_match({s},
        '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:?[0-9]{{2}})')
      AND (substr({s}, 20, 1) = 'Z'
           OR (CAST(substr({s}, 21, 2) AS INT) <= 23 AND CAST(right({s}, 2) AS INT) <= 59))
      AND CAST(substr({s}, 1, 4) AS INT) >= 1 AND CAST(substr({s}, 18, 2) AS INT) <= 59
    THEN try_strptime(substr({s}, 1, 19), '%Y-%m-%dT%H:%M:%S')
       - to_seconds(CASE WHEN substr({s}, 20, 1) = 'Z' THEN 0
                         ELSE (CASE WHEN substr({s}, 20, 1) = '-' THEN -1 ELSE 1 END)
                              * (CAST(substr({s}, 21, 2) AS INT) * 3600 + CAST(right({s}, 2) AS INT) * 60)
                    END)
    END)"""


OCCURRENCES_CTE = f"""
usable AS (
  SELECT fetch_id, period_year, period_month, page, fetched_at,
         json_extract(body, '$.response.docs') AS docs
  FROM archive_pages
  WHERE {GOOD_BODY}),
indexed AS (
  SELECT fetch_id, period_year, period_month, page, fetched_at, docs,
         CAST(unnest(range(CAST(json_array_length(docs) AS BIGINT))) AS INT) AS doc_index
  FROM usable),
occurrences AS (
  SELECT fetch_id, period_year, period_month, page, fetched_at, doc_index,
         CAST(json_extract(docs, '$[' || doc_index || ']') AS VARCHAR) AS doc,
         CASE WHEN json_type(json_extract(docs, '$[' || doc_index || ']'), '$._id') = 'VARCHAR'
              THEN json_extract_string(json_extract(docs, '$[' || doc_index || ']'), '$._id') END
           AS article_id
  FROM indexed)"""

TAGGED_CTE = f"""{OCCURRENCES_CTE},
{DAILY_SUMS_CTE},
keys AS (SELECT DISTINCT country_name, year(date) AS y, month(date) AS m FROM metrics),
tagged AS (
  SELECT o.fetch_id, o.doc_index, k.country_name, o.period_year, o.period_month, o.article_id, o.doc
  FROM occurrences o JOIN keys k ON o.period_year = k.y AND o.period_month = k.m
  WHERE {TOPICS.replace('doc', 'o.doc')} AND contains(lower(o.doc), lower(k.country_name)))"""

NEWS_CTE = f"""{TAGGED_CTE},
news AS (
  SELECT country_name,
         json_extract_string(doc, '$.abstract') AS abstract,
         json_extract_string(doc, '$.snippet') AS snippet,
         json_extract_string(doc, '$.byline.original') AS author,
         TRY_CAST(json_extract(doc, '$.word_count') AS BIGINT) AS word_count,
         {_utc("(CASE WHEN json_type(doc, '$.pub_date') = 'VARCHAR' THEN json_extract_string(doc, '$.pub_date') END)")}
           AS published_at
  FROM tagged)"""

RANKED_CTE = f"""{NEWS_CTE},
ranked AS (
  SELECT country_name, CAST(published_at AS DATE) AS day,
         CAST(row_number() OVER (PARTITION BY country_name, CAST(published_at AS DATE)
           ORDER BY published_at DESC, abstract DESC NULLS LAST, snippet DESC NULLS LAST,
                    author DESC NULLS LAST, word_count DESC NULLS LAST) AS INT) AS rank,
         published_at, abstract, snippet, author, word_count
  FROM news)"""

ARCHIVE_UNNEST_SQL = f"""WITH {OCCURRENCES_CTE}
SELECT fetch_id, period_year, period_month, page, fetched_at, doc_index, article_id FROM occurrences"""

FILTER_TOPICS_SQL = f"""WITH {OCCURRENCES_CTE}
SELECT fetch_id, doc_index, period_year, period_month, article_id FROM occurrences WHERE {TOPICS}"""

TAG_ARTICLES_SQL = f"""WITH {TAGGED_CTE}
SELECT fetch_id, doc_index, country_name, period_year, period_month, article_id FROM tagged"""

NEWS_ROWS_SQL = f"""WITH {NEWS_CTE}
SELECT country_name, abstract, snippet, author, word_count, published_at FROM news"""

PUB_DATE_PARSE_SQL = f"""WITH {OCCURRENCES_CTE},
raw AS (
  SELECT fetch_id, doc_index,
         CASE WHEN json_type(doc, '$.pub_date') = 'VARCHAR' THEN json_extract_string(doc, '$.pub_date')
              WHEN json_type(doc, '$.pub_date') IN ('NULL') OR json_type(doc, '$.pub_date') IS NULL THEN NULL
              ELSE CAST(json_extract(doc, '$.pub_date') AS VARCHAR) END AS pub_date,
         CASE WHEN json_type(doc, '$.pub_date') = 'VARCHAR' THEN json_extract_string(doc, '$.pub_date') END AS s
  FROM occurrences)
SELECT fetch_id, doc_index, pub_date, {_utc('s')} AS published_at, CAST({_utc('s')} AS DATE) AS day
FROM raw"""

RANK_ARTICLES_SQL = f"WITH {RANKED_CTE} SELECT * FROM ranked"

TOP_ARTICLES_SQL = f"WITH {RANKED_CTE} SELECT * FROM ranked WHERE rank <= 3"


def _slot(n: int, col: str) -> str:
    return f"max({col}) FILTER (WHERE rank = {n}) AS news_{n}_{col}"


RESULT_SQL = f"""WITH {RANKED_CTE},
slots AS (
  SELECT country_name, day,
         {", ".join(_slot(n, c) for n in (1, 2, 3)
                    for c in ("abstract", "snippet", "author", "word_count", "published_at"))}
  FROM ranked WHERE rank <= 3 GROUP BY country_name, day)
SELECT m.country_name, m.date, m.total_new_confirmed, m.total_new_deceased, m.total_new_persons_vaccinated,
       {", ".join(f"s.news_{n}_{c}" for n in (1, 2, 3)
                  for c in ("abstract", "snippet", "author", "word_count", "published_at"))}
FROM metrics m LEFT JOIN slots s ON s.country_name = m.country_name AND s.day = m.date"""

ATTACH_NTH_ARTICLE_SQL = f"""WITH {RANKED_CTE}
SELECT m.*, r.abstract, r.snippet, r.author, r.word_count, r.published_at
FROM metrics m LEFT JOIN ranked r ON r.country_name = m.country_name AND r.day = m.date AND r.rank = 1"""

MENTIONS_MONTHLY_SQL = f"""WITH {TAGGED_CTE}
SELECT country_name, period_year, period_month, COUNT(*) AS pairs, COUNT(DISTINCT article_id) AS articles
FROM tagged GROUP BY ALL"""

MULTI_COUNTRY_ARTICLES_SQL = f"""WITH {TAGGED_CTE}
SELECT fetch_id, doc_index, list_sort(list(DISTINCT country_name)) AS countries,
       CAST(COUNT(DISTINCT country_name) AS INT) AS n
FROM tagged GROUP BY fetch_id, doc_index HAVING COUNT(DISTINCT country_name) >= 2"""

NEWS_WITHOUT_METRICS_SQL = f"""WITH {NEWS_CTE}
SELECT n.country_name, CAST(n.published_at AS DATE) AS day, n.abstract, n.snippet, n.author,
       n.word_count, n.published_at
FROM news n
WHERE NOT EXISTS (SELECT 1 FROM metrics m
                  WHERE m.country_name = n.country_name AND m.date = CAST(n.published_at AS DATE))"""

DAYS_WITHOUT_NEWS_SQL = f"""WITH {NEWS_CTE}
SELECT m.* FROM metrics m
WHERE NOT EXISTS (SELECT 1 FROM news n
                  WHERE n.country_name = m.country_name AND CAST(n.published_at AS DATE) = m.date)"""

AUTHOR_ACTIVITY_SQL = f"""WITH {NEWS_CTE}
SELECT author, COUNT(*) AS news_rows, COUNT(DISTINCT country_name) AS countries,
       MIN(published_at) AS first_published_at, MAX(published_at) AS last_published_at
FROM news WHERE author IS NOT NULL GROUP BY author"""

TOP_NEWS_DAYS_SQL = f"""WITH {NEWS_CTE},
per_day AS (SELECT country_name, CAST(published_at AS DATE) AS day, COUNT(*) AS news_rows
            FROM news GROUP BY ALL),
ranked_days AS (
  SELECT country_name, CAST(row_number() OVER (PARTITION BY country_name
           ORDER BY news_rows DESC, day ASC) AS INT) AS rank, day, news_rows FROM per_day)
SELECT * FROM ranked_days WHERE rank <= 5"""

METRICS_NEWS_CORRELATION_SQL = f"""WITH {NEWS_CTE},
per_day AS (SELECT country_name, CAST(published_at AS DATE) AS day, COUNT(*) AS n FROM news GROUP BY ALL),
pairs AS (
  SELECT m.country_name, CAST(m.total_new_confirmed AS DOUBLE) AS x, CAST(COALESCE(p.n, 0) AS DOUBLE) AS y
  FROM metrics m LEFT JOIN per_day p ON p.country_name = m.country_name AND p.day = m.date
  WHERE m.total_new_confirmed IS NOT NULL)
SELECT country_name, COUNT(*) AS days,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY country_name"""

WORD_COUNT_STATS_SQL = f"""WITH {NEWS_CTE}
SELECT country_name, CAST(year(published_at) AS INT) AS year, CAST(month(published_at) AS INT) AS month,
       COUNT(*) AS news_rows, AVG(word_count) AS avg_word_count, MAX(word_count) AS max_word_count
FROM news GROUP BY ALL"""

TOPIC_TERM_HITS_SQL = f"""WITH {OCCURRENCES_CTE},
terms(term) AS (VALUES ('tourism'), ('travel'))
SELECT t.term, COUNT(o.doc) AS occurrences, COUNT(DISTINCT o.article_id) AS articles
FROM terms t LEFT JOIN occurrences o ON contains(lower(o.doc), t.term)
GROUP BY t.term"""

SECTION_TOPIC_BREAKDOWN_SQL = f"""WITH {OCCURRENCES_CTE}
SELECT CASE WHEN json_type(doc, '$.section_name') = 'VARCHAR'
            THEN json_extract_string(doc, '$.section_name') END AS section_name,
       COUNT(*) AS occurrences,
       COUNT(*) FILTER (WHERE {TOPICS}) AS topic_matches,
       COUNT(*) FILTER (WHERE {TOPICS}) / COUNT(*) AS share
FROM occurrences GROUP BY 1"""

KEYWORD_COUNTS_SQL = f"""WITH {OCCURRENCES_CTE},
kw AS (
  SELECT article_id, unnest(json_extract(doc, '$.keywords[*]')) AS k
  FROM occurrences
  WHERE article_id IS NOT NULL AND json_type(doc, '$.keywords') = 'ARRAY')
SELECT json_extract_string(k, '$.name') AS name, json_extract_string(k, '$.value') AS value,
       COUNT(DISTINCT article_id) AS articles
FROM kw
WHERE json_type(k, '$.name') = 'VARCHAR' AND json_type(k, '$.value') = 'VARCHAR'
GROUP BY 1, 2"""

PAGES_TO_REFETCH_SQL = f"""
WITH r AS (
  SELECT *, {GOOD_BODY} AS good
  FROM archive_pages)
SELECT period_year, period_month, page, COUNT(*) AS attempts,
       arg_max(status_code, (fetched_at, fetch_id)) AS last_status, MAX(fetched_at) AS last_fetched_at
FROM r GROUP BY ALL HAVING NOT bool_or(good)"""

ARCHIVE_STATUS_SQL = f"""WITH {DAILY_SUMS_CTE},
wanted AS (SELECT DISTINCT CAST(year(date) AS INT) AS period_year, CAST(month(date) AS INT) AS period_month
           FROM metrics),
r AS (
  SELECT period_year, period_month,
         {GOOD_BODY} AS good,
         body FROM archive_pages),
counts AS (
  SELECT period_year, period_month, COUNT(*) AS responses, COUNT(*) FILTER (WHERE good) AS good_responses,
         CAST(COALESCE(SUM(CASE WHEN good THEN json_array_length(body, '$.response.docs') END), 0) AS BIGINT)
           AS articles
  FROM r GROUP BY ALL)
SELECT w.period_year, w.period_month, COALESCE(c.responses, 0) AS responses,
       COALESCE(c.good_responses, 0) AS good_responses, COALESCE(c.articles, 0) AS articles,
       CASE WHEN COALESCE(c.responses, 0) = 0 THEN 'missing'
            WHEN COALESCE(c.good_responses, 0) = 0 THEN 'failed' ELSE 'ok' END AS status
FROM wanted w LEFT JOIN counts c USING (period_year, period_month)"""

PERIOD_PATHS_SQL = f"""WITH {DAILY_SUMS_CTE}
SELECT DISTINCT CAST(year(date) AS INT) AS period_year, CAST(month(date) AS INT) AS period_month,
       'archive/' || year(date) || '/' || month(date) || '.json' AS path
FROM metrics"""

RESULT_DIGEST_SQL = f"""WITH result AS ({RESULT_SQL.replace("WITH ", "WITH ", 1)})
SELECT country_name, date, total_new_confirmed, total_new_deceased, total_new_persons_vaccinated,
       news_1_snippet, news_1_published_at, news_2_snippet, news_2_published_at,
       news_3_snippet, news_3_published_at
FROM result"""

ROW_COUNTS_SQL = f"""WITH result AS ({RESULT_SQL}),
news_count AS ({NEWS_ROWS_SQL})
SELECT 'raw.metrics_2020' AS table_name, COUNT(*) AS total FROM result
UNION ALL SELECT 'raw.news_2020', COUNT(*) FROM news_count
UNION ALL SELECT 'result.result', COUNT(*) FROM result"""

MENTIONS_DAILY_SQL = f"""WITH {NEWS_CTE}
SELECT country_name, CAST(published_at AS DATE) AS day, COUNT(*) AS articles
FROM news WHERE published_at IS NOT NULL GROUP BY ALL"""

FETCH_MONITOR_SQL = f"""
WITH r AS (SELECT *, {GOOD_BODY} AS good FROM archive_pages)
SELECT period_year, period_month, COUNT(*) AS responses, COUNT(*) FILTER (WHERE good) AS good_responses,
       CAST(COALESCE(SUM(CASE WHEN good THEN json_array_length(body, '$.response.docs') END), 0) AS BIGINT)
         AS articles,
       COUNT(*) FILTER (WHERE status_code <> 200) AS bad_status, MAX(fetched_at) AS last_fetched_at
FROM r GROUP BY ALL"""

COUNTRY_MENTIONS_ALL_SQL = f"""WITH {OCCURRENCES_CTE},
countries AS (SELECT DISTINCT country_name FROM locations WHERE country_name IS NOT NULL)
SELECT o.fetch_id, o.doc_index, o.period_year, o.period_month, c.country_name
FROM occurrences o JOIN countries c ON contains(lower(o.doc), lower(c.country_name))"""

COUNTRY_COOCCURRENCE_SQL = f"""WITH {OCCURRENCES_CTE},
countries AS (SELECT DISTINCT country_name FROM locations WHERE country_name IS NOT NULL),
named AS (
  SELECT DISTINCT o.article_id, c.country_name
  FROM occurrences o JOIN countries c ON contains(lower(o.doc), lower(c.country_name))
  WHERE o.article_id IS NOT NULL)
SELECT a.country_name AS country_a, b.country_name AS country_b, COUNT(*) AS articles
FROM named a JOIN named b ON a.article_id = b.article_id AND a.country_name < b.country_name
GROUP BY 1, 2"""

ARCHIVE_UNNEST_LOAD_SQL = f"""WITH {OCCURRENCES_CTE}
SELECT fetch_id, period_year, period_month, page, fetched_at, doc_index, article_id, doc FROM occurrences"""

# The view ``archive_files`` holds the files of the archive's monthly layout.
ARCHIVE_FETCH_LOAD_SQL = f"""WITH {DAILY_SUMS_CTE},
wanted AS (SELECT DISTINCT CAST(year(date) AS INT) AS y, CAST(month(date) AS INT) AS m FROM metrics),
answers AS (
  SELECT y, m, path, content AS body FROM wanted LEFT JOIN archive_files ON ends_with(path, '/' || y || '/' || m || '.json'))
SELECT y AS period_year, m AS period_month, path, body, COALESCE({GOOD_BODY}, false) AS good,
       CASE WHEN COALESCE({GOOD_BODY}, false) THEN CAST(json_array_length(body, '$.response.docs') AS BIGINT) ELSE 0 END AS articles
FROM answers"""

# The result of the default countries and two more, without observations that lack a country code.
EXTENDED_RESULT_SQL = RESULT_SQL.replace(
    f"country_name IN {WATCHED}", f"country_code IS NOT NULL AND country_name IN {WATCHED[:-1]}, 'France', 'Germany')")

_EARLY_RESULT_SQL = RESULT_SQL.replace(
    "FROM observations", "FROM (SELECT * FROM observations WHERE loaded_at <= TIMESTAMP '2021-01-01')").replace(
    "FROM archive_pages", "FROM (SELECT * FROM archive_pages WHERE fetched_at <= TIMESTAMP '2021-01-01')")


def _day_totals(side: str) -> str:
    sums = ", ".join(f"CAST(SUM({column}) AS BIGINT) AS {name}_{side}" for name, column in (
        ("confirmed", "total_new_confirmed"), ("deceased", "total_new_deceased"), ("vaccinated", "total_new_persons_vaccinated")))
    return f"SELECT country_name, date, {sums} FROM {side}_rows GROUP BY country_name, date"


_NEWS = "COLUMNS('news_.*')"

RESULT_CHANGES_SQL = f"""WITH before_rows AS ({_EARLY_RESULT_SQL}), after_rows AS ({RESULT_SQL}),
changed AS (
  SELECT DISTINCT country_name, date FROM (
    (SELECT * FROM after_rows EXCEPT ALL SELECT * FROM before_rows)
    UNION ALL (SELECT * FROM before_rows EXCEPT ALL SELECT * FROM after_rows))),
news_before AS (
  SELECT DISTINCT country_name, date, {_NEWS}
  FROM (SELECT country_name, date FROM after_rows) LEFT JOIN before_rows USING (country_name, date)),
news_moved AS (
  SELECT DISTINCT country_name, date FROM (
    SELECT country_name, date, {_NEWS} FROM after_rows EXCEPT SELECT * FROM news_before))
SELECT country_name, date, b.date IS NULL AS is_new, confirmed_before, confirmed_after, deceased_before, deceased_after,
       vaccinated_before, vaccinated_after, n.date IS NOT NULL AS news_changed
FROM changed JOIN ({_day_totals('after')}) USING (country_name, date)
LEFT JOIN ({_day_totals('before')}) b USING (country_name, date) LEFT JOIN news_moved n USING (country_name, date)"""
