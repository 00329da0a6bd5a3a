-- uses: stg_user as stored, synced_user as raw_user, stg_user as merged
SELECT *, 'unchanged' AS action FROM (FROM merged INTERSECT FROM stored)
UNION ALL
SELECT *,
       if(EXISTS (FROM stored WHERE user_id IS NOT DISTINCT FROM changed.user_id),
          'updated', 'inserted')
FROM (FROM merged EXCEPT FROM stored) AS changed
