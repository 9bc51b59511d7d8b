SELECT
    entity,
    date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS payloads,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (status != 'ok') AS refused,
    coalesce(sum(json_array_length(elements)), 0)::BIGINT AS elements
FROM {{responses}}
GROUP BY ALL
