-- top_reported_pans: 20 taxpayer ids on the most active records.
WITH c AS (
    SELECT pan, count(*) AS records FROM stmt_ledger WHERE status_flag = 'A' AND pan IS NOT NULL GROUP BY pan
), r AS (
    SELECT *, row_number() OVER (ORDER BY records DESC, pan ASC) AS rank_pos FROM c
)
SELECT CAST(rank_pos AS INTEGER) AS rank_pos, pan, records, pan IN (SELECT pan FROM pan_master) AS in_master
FROM r WHERE rank_pos <= 20
