SELECT DISTINCT user_id, person_id, md5(user_id) AS user_hash FROM ad_accounts
