SELECT * EXCLUDE (location_count)
FROM $home_location
