"""DuckDB SQL equivalents of the media queries."""

MEDIA_CDC_JOB = """
SELECT * EXCLUDE (change_type, commit_ts) FROM watch_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY commit_ts DESC) = 1 AND change_type != 'DELETE'
"""

_SESSIONS = f"""
SELECT * REPLACE (trim(country, ' ') AS country), stream_duration_sec / 60 AS watched, if(completed, 1, 0) AS finished
FROM ({MEDIA_CDC_JOB}) WHERE content_id IS NOT NULL AND stream_duration_sec > 0
"""

_TITLES = """
SELECT DISTINCT content_id, title, content_type,
       array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower(genre), ' ')], ' ') AS genre
FROM media_titles WHERE release_year <= 2025
"""

_AUDIENCE_MEASURES = (
    "count(*) AS view_count, count(DISTINCT subscriber_id) AS unique_viewers"
)
_ENGAGEMENT_MEASURES = (
    "avg(watched) AS avg_watch_min, 100 * avg(finished) AS completion_pct"
)

MEDIA_VIEWING_JOB = f"""
SELECT event_ts::DATE AS event_date, genre, country, {_AUDIENCE_MEASURES}, {_ENGAGEMENT_MEASURES}, avg(buffering_events) AS avg_buffering
FROM ({_SESSIONS}) JOIN ({_TITLES}) USING (content_id) WHERE subscriber_id IS NOT NULL GROUP BY ALL
"""

MEDIA_CONTENT_POPULARITY = f"""
SELECT content_id, title, genre, content_type, count(*) AS total_views, count(DISTINCT subscriber_id) AS unique_viewers,
       sum(watched) AS total_watch_minutes, {_ENGAGEMENT_MEASURES}
FROM ({_SESSIONS}) JOIN ({_TITLES}) USING (content_id) GROUP BY ALL
"""

MEDIA_PLAN_ENGAGEMENT = f"""
SELECT plan_type, quality, age_group, {_AUDIENCE_MEASURES}, {_ENGAGEMENT_MEASURES}, avg(buffering_events) AS avg_buffering
FROM ({_SESSIONS}) WHERE subscriber_id IS NOT NULL GROUP BY ALL
"""

MEDIA_SUBSCRIBER_ENGAGEMENT = f"""
SELECT plan_type, country, {_AUDIENCE_MEASURES}, sum(watched) AS total_watch_minutes, {_ENGAGEMENT_MEASURES}
FROM ({_SESSIONS}) WHERE subscriber_id IS NOT NULL GROUP BY ALL
"""

MEDIA_METRIC_LAYER = f"""
SELECT if(grouping(quality) = 0, 'plan_quality', if(grouping(genre) = 0, 'month_genre', 'total')) AS grain,
       plan_type, quality, event_month, genre, {_AUDIENCE_MEASURES}, avg(watched) AS avg_watch_min,
       avg(finished) AS completion_rate, avg(buffering_events) AS avg_buffering
FROM (SELECT *, date_trunc('month', event_ts)::DATE AS event_month FROM ({_SESSIONS}))
LEFT JOIN ({_TITLES}) USING (content_id)
GROUP BY GROUPING SETS ((plan_type, quality), (event_month, genre), ())
"""

MEDIA_DAILY_ENGAGEMENT = f"""
SELECT event_ts::DATE AS stream_date, content_type, plan_type, count(*) AS stream_count,
       sum(watched) AS total_watch_min,
       avg(least(watched / duration_min, 1)) FILTER (duration_min > 0) AS avg_engagement,
       avg(if(stream_duration_sec >= 54::BIGINT * duration_min, 1, 0)) FILTER (duration_min > 0) AS completion_rate
FROM ({_SESSIONS}) JOIN (SELECT DISTINCT * FROM media_titles WHERE release_year <= 2025) USING (content_id)
WHERE subscriber_id IS NOT NULL GROUP BY ALL
"""
