-- The unvisited businesses in each user's first two cities, scored and ranked.
WITH matrix AS $rating_matrix, scores AS (
    SELECT m.user_id, item AS business_id, b.city, b.state, choice,
           sum(cooccurrence * star_sum) / row_total AS score
    FROM matrix m
    JOIN $item_weights ON neighbor = m.business_id
    JOIN businesses b ON b.business_id = item
    JOIN $user_locations l ON l.user_id = m.user_id AND l.city = b.city AND l.state = b.state
    WHERE choice <= 2
    GROUP BY m.user_id, item, b.city, b.state, choice, row_total
)
SELECT *, row_number() OVER (
              PARTITION BY user_id, choice ORDER BY score DESC, business_id DESC
          )::INTEGER AS rank
FROM scores
ANTI JOIN matrix USING (user_id, business_id)
