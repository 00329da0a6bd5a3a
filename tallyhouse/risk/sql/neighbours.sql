-- uses: identifier_links
SELECT DISTINCT a.user_id, b.user_id AS neighbour
FROM identifier_links AS a JOIN identifier_links AS b USING (kind, value)
