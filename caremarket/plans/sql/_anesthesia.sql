-- Shared anesthesia step, pasted after {staging}: the mean non-qualifying
-- conversion factor per state, factor rows matched to locality rows.
anes_loc AS (
  SELECT DISTINCT trim(mac) AS mac, TRY_CAST(trim(locality_number) AS INTEGER) AS loc,
    coalesce((SELECT postal FROM states WHERE k = upper(trim(state))), trim(state)) AS st
  FROM gpci_localities WHERE nullif(trim(state), '') IS NOT NULL
),
anes_state AS (
  SELECT st AS state, avg(f) AS factor, count(*) AS rows
  FROM (
    SELECT l.st, TRY_CAST(nullif(trim(a.non_qualifying_factor), '') AS DOUBLE) AS f
    FROM anes_factors a JOIN anes_loc l
      ON trim(a.contractor) = l.mac AND TRY_CAST(trim(a.locality) AS INTEGER) = l.loc
  ) GROUP BY st
),
