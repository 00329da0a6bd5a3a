-- uses: int_address as stored, synced_user as raw_user, int_address as synced
WITH expected AS (SELECT address_id, street_address, state, country FROM stored),
actual AS (SELECT address_id, street_address, state, country FROM synced)
SELECT 'extra' AS side, * FROM (FROM actual EXCEPT ALL FROM expected)
UNION ALL SELECT 'missing', * FROM (FROM expected EXCEPT ALL FROM actual)
