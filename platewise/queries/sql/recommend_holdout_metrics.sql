WITH early AS (
    FROM $dated_reviews WHERE day < DATE '2023-01-01'
), late AS (
    FROM $dated_reviews WHERE day >= DATE '2023-01-01'
), targets AS (
    (WITH reviews AS (FROM late) SELECT user_id, business_id FROM $rating_matrix)
    EXCEPT
    (WITH reviews AS (FROM early) SELECT user_id, business_id FROM $rating_matrix)
), outcomes AS (
    WITH reviews AS (FROM early)
    SELECT user_id, rank, unnest(range(1, 9)) AS k
    FROM targets
    SEMI JOIN $home_location h USING (user_id)
    LEFT JOIN $home_recommendations USING (user_id, business_id)
), users AS (
    SELECT k, user_id, count(*) AS targets, count(*) FILTER (rank <= k) AS hits,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
    FROM outcomes
    GROUP BY k, user_id
)
SELECT k::INTEGER AS k, count(user_id) AS user_count, avg((hits > 0)::INTEGER) AS hit_rate,
       avg(hits / k) AS mean_precision, avg(hits / targets) AS mean_recall,
       avg(gain / list_sum(list_transform(range(least(k, targets)), lambda i: 1 / log2(i + 2))))
           AS mean_ndcg
FROM range(1, 9) lengths(k)
LEFT JOIN users USING (k)
GROUP BY lengths.k
