SELECT business_id, name, unnest([1, 2, 3, 4]) AS aspect_no,
       unnest(['food', 'environment', 'service', 'price']) AS aspect,
       unnest([food, environment, service, price]) AS score
FROM $aspect_profile
JOIN $restaurants USING (business_id)
