WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
addresses AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT DISTINCT ON (page_id)
       addresses.*, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules
       ON ends_with('.' || addresses.host, '.' || rules.host)
      AND starts_with(addresses.path, rules.path)
ORDER BY page_id, length(rules.host || rules.path) DESC
