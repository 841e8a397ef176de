-- Reviews with their day, which is null unless the date is a real day in the standard form.
SELECT *,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(date AS DATE) END AS day
FROM reviews
