-- uses: stg_user
WITH named AS (
    SELECT user_id, date_of_birth, zip_code,
           string_split(lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')), '')
               AS letters
    FROM stg_user
),
compared AS (
    SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.letters AS x, b.letters AS y,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named AS a JOIN named AS b USING (date_of_birth, zip_code)
    WHERE a.user_id < b.user_id AND a.letters IS NOT NULL AND b.letters IS NOT NULL
)
-- levenshtein counts bytes, so every letter is first replaced by a single byte.
SELECT user_id_a, user_id_b,
       levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN x], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN y], '')
       ) AS name_distance
FROM compared
WHERE name_distance <= 2
