-- uses: int_user
SELECT sha256('example:' || user_id) AS user_key,
       CASE WHEN contains(email, '@') THEN lower(trim(string_split(email, '@')[-1], ' '))
       END AS email_domain,
       year(CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND date_of_birth >= '0001'
                 THEN TRY_CAST(date_of_birth AS DATE)
            END) AS birth_year,
       gender, role
FROM int_user
