SELECT profile_id, nullif(user_code, '') AS user_code, nullif(member_id, '') AS member_id,
    nullif(occupation, '') AS occupation, nullif(remarks, '') AS remarks, created_at
FROM customer_profile
