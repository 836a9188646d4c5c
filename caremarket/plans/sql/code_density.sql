WITH
{staging}
per AS (SELECT code, CAST(sum(services) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes
        FROM geo WHERE geo_level = 'National' GROUP BY code)
SELECT code, services, benes, round_half(services / nullif(benes, 0), 2) AS density FROM per
