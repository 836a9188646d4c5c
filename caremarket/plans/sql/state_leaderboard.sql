WITH
{staging}
{fact}
{summary}
per AS (SELECT state, sum(allowed) AS allowed, CAST(sum(benes) AS BIGINT) AS benes FROM cond_states GROUP BY state),
r AS (SELECT row_number() OVER (ORDER BY allowed DESC NULLS LAST, state ASC NULLS LAST) AS rk, * FROM per)
SELECT CAST(rk AS INTEGER) AS rank, state, allowed, benes FROM r WHERE rk <= 20
